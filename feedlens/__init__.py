"""feedlens: social-media and competitor analytics as Spark DataFrame jobs.

The package turns scraped post records and web search results into the
tables a marketing-research team reads: engagement, content mix, hashtag
performance, posting patterns, caption language, audience questions, mined
competitor facts, relational exports and per-account / per-brand reports.

Layout
------
functions   column expressions (post time, engagement, language, keyword tags, ...)
sources     readers for the post, account, search-result and export-file tables
operators   DataFrame -> DataFrame transformations (dedup, aggregates, top-k, mining)
sinks       writers: CSV, Parquet, JSON Lines, SQL tables, analysis package, reports
streaming   Structured Streaming jobs over post records and search hits
plans       named jobs of (spark, tables_dir) that read the tables and build a plan
"""

__version__ = "0.1.0"
