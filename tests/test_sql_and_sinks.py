"""SQL registration and file sinks: SQL forms equal the DataFrame jobs; files read back."""

from __future__ import annotations

from oracle import _norm, _sort_key

from verdant import jobs
from verdant.operators import catalog
from verdant.sources.tables import read_headed_csv, read_table
from verdant.sql import register_sql


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)


def test_sql_function_and_view_match_jobs(spark, sf01):
    register_sql(spark, sf01)
    assert _rows(spark.sql("SELECT * FROM next_city_to_scrape(3)")) == _rows(jobs.next_cities(spark, sf01, k=3))
    assert _rows(spark.sql("SELECT * FROM scraping_dashboard")) == _rows(jobs.dashboard(spark, sf01))


def test_catalog_csv_round_trip(spark, sf01, scratch_dir):
    written = jobs.export_catalog_csv(spark, sf01, out_dir=f"{scratch_dir}/catalog")
    schema = "state string, state_path string, city string, city_path string, entries int, full_path string, url string"
    back = read_headed_csv(spark, f"{scratch_dir}/catalog", schema)
    assert back.collect() == written.orderBy("line").drop("line").collect()


def test_empty_catalog_writes_nothing(spark, sf01, scratch_dir):
    from verdant.sources import sinks

    empty = catalog.extract_cities(read_table(spark, sf01, "index_pages")).limit(0)
    assert sinks.write_headed_csv(empty, f"{scratch_dir}/none") is None
    import os

    assert not os.path.exists(f"{scratch_dir}/none")
