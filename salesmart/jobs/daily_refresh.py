"""The daily refresh as a job to submit, with its settings taken from Spark's configuration.

    spark-submit --py-files salesmart.zip \\
        --conf spark.salesmart.raw.path=s3a://bucket/raw \\
        --conf spark.salesmart.curated.path=s3a://bucket/curated \\
        --conf spark.salesmart.dimension.table=mart.dim_category \\
        salesmart/jobs/daily_refresh.py

The dimension is a catalog table, or a database table if ``spark.salesmart.jdbc.url``
is set: ``dim_category`` in the schema ``public``, unless ``spark.salesmart.dimension.table``
and ``spark.salesmart.jdbc.schema`` name others.  Every ``spark.salesmart.jdbc.option.NAME``
(user, password, driver) is passed to the connection.  A missing or empty setting ends the
job before it reads or writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.refresh import RefreshSettings, run_daily_refresh
from salesmart.session import checkpoint_root
from salesmart.sources import jdbc

PREFIX = "spark.salesmart."


DATABASE_DEFAULTS = {"dimension.table": "dim_category", "jdbc.schema": "public"}


def _settings(spark: SparkSession) -> dict[str, str]:
    """The job's settings by short name; missing and empty ones raise ValueError, which names them."""
    names = ["raw.path", "curated.path", "dimension.table"]
    in_database = spark.conf.get(PREFIX + "jdbc.url", None) is not None
    if in_database:
        names += ["jdbc.url", "jdbc.schema"]
    defaults = DATABASE_DEFAULTS if in_database else {}
    found = {name: spark.conf.get(PREFIX + name, defaults.get(name, "")) for name in names}
    missing = [PREFIX + name for name, value in found.items() if not value.strip()]
    if missing:
        raise ValueError(f"missing refresh settings: {', '.join(missing)}")
    return found


def _dimension(spark: SparkSession, settings: dict[str, str]) -> str | DataFrame:
    table, url = settings["dimension.table"], settings.get("jdbc.url")
    if url is None:
        return table
    start = f"{PREFIX}jdbc.option."
    options = {name.removeprefix(start): value for name, value in spark.conf.getAll.items() if name.startswith(start)}
    # Fetched once: the size check and the join read the kept copy, not the database.
    checkpoint_root(spark)
    return jdbc.fetch_dimension(spark, url, table, options, settings["jdbc.schema"]).checkpoint()


def configured_settings(spark: SparkSession) -> RefreshSettings:
    """The refresh settings that the session's configuration holds; missing ones raise ValueError."""
    found = _settings(spark)
    return RefreshSettings(found["raw.path"], found["curated.path"], _dimension(spark, found))


def main() -> None:
    spark = SparkSession.builder.appName("salesmart-daily-refresh").getOrCreate()
    print(run_daily_refresh(spark, configured_settings(spark)).summary())


if __name__ == "__main__":
    main()
