"""verdant: Spark jobs that turn captured restaurant-directory pages into venue tables.

The library reads stored listing responses, index pages, detail pages, run
logs, queue rows and status events, and computes catalogs, venue rows,
queue updates, merges, quality checks and monitoring reports as DataFrame,
SQL and Structured Streaming jobs.  It never fetches pages itself.
"""

__version__ = "0.1.0"
