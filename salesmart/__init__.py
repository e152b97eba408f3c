"""salesmart: a daily-by-category transaction mart on Apache Spark.

Raw JSON Lines transactions are typed strictly, joined to a category
dimension, totalled per day and category into day-partitioned Parquet, and
served as category, daily, monthly and top-k reports.  Every step is a
Spark DataFrame plan: Catalyst prunes columns, pushes filters into the
Parquet scans and picks the join strategy; no step gathers data on the
Spark driver.

Layout:

* ``schemas``    - the fixed raw, dimension, seed and curated schemas.
* ``functions``  - column expressions (strict day parsing, name forms, JSON typing).
* ``sources``    - readers: project tables, landing lines, result pages, curated folders, JDBC.
* ``operators``  - DataFrame -> DataFrame transforms (enrich, curate, reports, statistics,
                   data-quality checks, dimension maintenance).
* ``plans``      - jobs with side effects: the daily refresh, merges, catalog tables, sinks.
* ``streaming``  - the Structured Streaming form of the daily totals.
* ``jobs``       - one function per named query, each taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
