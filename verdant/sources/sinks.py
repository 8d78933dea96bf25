"""Writers: tables, headed CSV files, text exports and JSON documents.

Writers never delete: each output goes to a folder the caller names, and
jobs that need a fresh location take a new one under the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``; ``append`` adds files, never rewrites."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_new(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet; return them.

    ``df`` should be materialised, as it is read again.
    """
    spark = df.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        df = df.join(spark.read.schema(df.schema).parquet(path).select(key), key, "left_anti").select(*df.columns)
    write_table(df, path, mode="append")
    return df


def write_headed_csv(
    df: DataFrame, path: str, order: list | None = None, drop: list[str] | None = None
) -> str | None:
    """Headed UTF-8 CSV; fields with commas, quotes or line breaks are quoted and quotes doubled.

    Values keep padding spaces, and time stamps their microseconds.

    Rows keep ``order`` across part files (range-partitioned sort); columns in
    ``drop`` serve the order only and are not written.  Nothing is written
    for an empty input.
    """
    if df.isEmpty():
        return None
    out = df.orderBy(*order) if order else df
    if drop:
        out = out.drop(*drop)
    out.write.mode("errorifexists").options(
        header=True, quote='"', escape='"', encoding="UTF-8", ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    ).csv(path)
    return path


def write_text_with_header(lines: DataFrame, line_col: str, header: str, path: str, order: list) -> str:
    """One text output: the header line first, then the lines in ``order``.

    The header sorts before every line, so after Spark's range-partitioned
    sort it opens the first part file, and the parts read in name order
    form one document.
    """
    head = lines.sparkSession.createDataFrame([(0, header)], "_k int, value string")
    body = lines.select(F.lit(1).alias("_k"), F.col(line_col).alias("value"), *order)
    sort_cols = [F.col("_k")] + [F.col(c) if isinstance(c, str) else c for c in order]
    unioned = body.unionByName(head, allowMissingColumns=True)
    unioned.orderBy(*sort_cols).select("value").write.mode("errorifexists").text(path)
    return path


def write_city_documents(docs: DataFrame, path: str) -> str:
    """JSON documents as text lines under ``state=/city=`` folders.

    The rebalance hint clusters each city's documents into one task (one
    file per city for ordinary cities) and lets adaptive execution split a
    hot city's documents over several tasks instead of one.
    """
    out = docs.select("state", "city", F.col("document").alias("value")).hint("rebalance", "state", "city")
    out.write.partitionBy("state", "city").mode("errorifexists").text(path)
    return path


def write_concurrently(*writes: Callable[[], object]) -> list[object]:
    """Run independent writes as concurrent Spark jobs and wait for all of them.

    Each callable starts one write; Spark schedules their stages side by side,
    so small outputs do not wait for large ones.  The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        futures = [pool.submit(w) for w in writes]
        return [f.result() for f in futures]
