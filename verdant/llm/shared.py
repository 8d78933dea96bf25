"""Ship a bounded model to the tasks of a text function."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf


def model_udf(spark: SparkSession, model: object, apply: Callable[..., pa.Array], returns: str):
    """Column function that calls ``apply(model, *arrays)`` on Arrow arrays.

    The model is broadcast once and unpacked once per task.  The function
    counts as non-deterministic so that Spark evaluates it once per row, even
    when several columns or filters read its result.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    unpacked: list = []

    def run(*columns: pa.Array) -> pa.Array:
        if not unpacked:
            unpacked.append(cloudpickle.loads(packed.value))
        return apply(unpacked[0], *columns)

    run.__annotations__ = {"columns": pa.Array, "return": pa.Array}
    return arrow_udf(run, returns).asNondeterministic()
