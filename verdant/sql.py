"""SQL access: the stored tables as temporary views, plus the queue pick and the
monitoring dashboard as a SQL table function and a view.

After ``register_sql(spark, tables_dir)``::

    SELECT * FROM next_city_to_scrape(3);
    SELECT * FROM scraping_dashboard;
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from verdant.schemas import TABLES
from verdant.sources.tables import read_table

# Scheduling pick as SQL: due pending cities by priority, most listings, oldest, id.
NEXT_CITY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION next_city_to_scrape(k INT)
RETURNS TABLE (rank INT, id STRING, state STRING, city STRING, entries INT, full_path STRING, url STRING,
               scrape_priority STRING)
RETURN
  SELECT rank, id, state, city, entries, full_path, url, scrape_priority FROM (
    SELECT CAST(row_number() OVER (
             ORDER BY CASE scrape_priority WHEN 'high' THEN 0 WHEN 'medium' THEN 1 WHEN 'low' THEN 2 ELSE 3 END,
                      entries DESC NULLS LAST, created_at ASC NULLS LAST, id) AS INT) AS rank,
           id, state, city, entries, full_path, url, scrape_priority
    FROM city_queue
    WHERE trigger_status = 'pending'
      AND (last_scraped IS NULL OR last_scraped < TIMESTAMP '{as_of}' - INTERVAL 24 HOURS)
  ) ranked
  WHERE rank <= k
"""

# Monitoring dashboard as a SQL view over the registered tables.
DASHBOARD_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW scraping_dashboard AS
SELECT pending_cities, running_cities, completed_cities, error_cities,
       total_restaurants, vegan_restaurants, vegetarian_restaurants, veg_friendly_restaurants,
       scrapes_last_24h, errors_last_24h, avg_duration_seconds_24h, avg_restaurants_per_city, last_scrape_time
FROM
 (SELECT 1 AS k,
         count_if(trigger_status = 'pending') AS pending_cities,
         count_if(trigger_status = 'running') AS running_cities,
         count_if(trigger_status = 'completed') AS completed_cities,
         count_if(trigger_status = 'error') AS error_cities FROM city_queue) q
 JOIN
 (SELECT 1 AS k, count(*) AS total_restaurants,
         count_if(type = 'vegan') AS vegan_restaurants,
         count_if(type = 'vegetarian') AS vegetarian_restaurants,
         count_if(type IN ('veg-options', 'veg-friendly')) AS veg_friendly_restaurants FROM venues) v USING (k)
 JOIN
 (SELECT 1 AS k,
         count_if(started_at > TIMESTAMP '{as_of}' - INTERVAL 24 HOURS) AS scrapes_last_24h,
         count_if(started_at > TIMESTAMP '{as_of}' - INTERVAL 24 HOURS AND status = 'error') AS errors_last_24h,
         CAST(avg(CASE WHEN started_at > TIMESTAMP '{as_of}' - INTERVAL 24 HOURS AND status = 'completed'
                       THEN duration_seconds END) AS DOUBLE) AS avg_duration_seconds_24h,
         CAST(avg(CASE WHEN status = 'completed' THEN restaurants_found END) AS DOUBLE) AS avg_restaurants_per_city,
         max(started_at) AS last_scrape_time FROM run_logs) l USING (k)
"""


def register_sql(spark: SparkSession, tables_dir: str, as_of: str = "2024-01-31 00:00:00+00:00") -> None:
    """Register every stored table as a temporary view, the pick function and the dashboard view."""
    for name in TABLES:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    spark.sql(NEXT_CITY_FUNCTION.format(as_of=as_of))
    spark.sql(DASHBOARD_VIEW.format(as_of=as_of))
