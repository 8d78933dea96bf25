"""Jobs with a SQL statement of their result: Spark result equals DuckDB running that SQL on the same tables."""

from __future__ import annotations

import pytest
from oracle import assert_same

from verdant import jobs
from verdant.operators import queue


def test_apply_run_results_matches_duckdb_sql(spark, sf01, odd, scratch_dir):
    for i, tables_dir in enumerate((sf01, odd)):
        df = jobs.apply_run_results(spark, tables_dir, out_dir=f"{scratch_dir}/q{i}")
        assert_same(df, tables_dir, queue.APPLY_RUN_RESULTS_SQL)
