"""Read the stored tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.schemas import TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema.

    Projection and filters applied later reach the Parquet scan, so a job
    that needs two columns reads two columns.
    """
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def read_headed_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headed UTF-8 CSV (catalog or queue file) with an explicit schema.

    Quotes are doubled inside quoted fields, which may hold line breaks, as
    the writers produce them; empty text is read as NULL.  One task reads a
    file, so large tables should come in several files.
    """
    return (
        spark.read.schema(schema)
        .options(header=True, quote='"', escape='"', encoding="UTF-8", mode="FAILFAST", multiLine=True, emptyValue="")
        .csv(path)
        .replace("", None)
    )
