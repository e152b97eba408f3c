"""Daily demand forecasts per category name, and how well they did in the past.

A name's level is smoothed recursively over all its days, each day's demand first
divided by its weekday's factor.  Weekday factors and the growth per day are fitted on
the total of all names, since most names alone sell too little to show them.  How fast
old days fade and how much of the growth to expect are chosen by forecasting the last
weeks before the start from the days before those.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.daily_series import every_day

#: Weeks of history for weekday factors and growth, and days on which the parameters are tried.
WEEKS, TRIED_DAYS = 12, 28
#: Share of its weight that a day loses to each later day, and share of the growth that goes on.
FADING, GROWING = (0.01, 0.02, 0.04, 0.08), (0.0, 0.5, 1.0)
#: Growth per day beyond this is taken for noise.
MOST_GROWTH = 0.005


def _seasons(daily: DataFrame, origins: Sequence[dt.date]) -> DataFrame:
    """For each origin the seven weekdays' factors and the daily growth in the weeks before it."""
    day = F.col("transaction_date")
    totals = daily.groupBy("transaction_date").agg(F.sum("demand").alias("total"))
    origin = F.explode(F.array(*[F.lit(o) for o in sorted(set(origins))]))
    recent = totals.withColumn("origin", origin).where(
        (day < F.col("origin")) & (day >= F.date_sub("origin", 7 * WEEKS))
    )
    # One average day is added to each weekday, so a weekday without sales keeps a small factor.
    average = F.sum("total") / F.lit(7.0 * WEEKS)
    by_weekday = [F.coalesce(F.sum(F.when(F.weekday(day) == k, F.col("total"))), F.lit(0)) for k in range(7)]
    factors = [F.coalesce(F.try_divide(s + average, average * (WEEKS + 1)), F.lit(1.0)) for s in by_weekday]
    slope = F.regr_slope(F.col("total").cast("double"), F.datediff(day, F.lit(dt.date(2000, 1, 1))).cast("double"))
    growth = F.coalesce(F.try_divide(slope, average), F.lit(0.0))
    return recent.groupBy("origin").agg(
        F.array(*factors).alias("factors"),
        F.greatest(F.lit(-MOST_GROWTH), F.least(F.lit(MOST_GROWTH), growth)).alias("growth"),
    )


def _level(fading: float, growing: float) -> Column:
    """The level after the last day of ``history``: recent days weigh more, and old ones are grown to today."""
    def with_next_day(state: Column, demand: Column) -> Column:
        grown = state["demand"] * (1 + F.lit(growing) * F.col("growth"))
        return F.struct(
            (demand + F.lit(1 - fading) * grown).alias("demand"), (1 + F.lit(1 - fading) * state["weight"]).alias("weight")
        )

    nothing = F.struct(F.lit(0.0).alias("demand"), F.lit(0.0).alias("weight"))
    return F.aggregate("history", nothing, with_next_day, lambda state: state["demand"] / state["weight"])


def _outlooks(series: DataFrame, seasons: DataFrame, origins: Sequence[dt.date], days: int) -> DataFrame:
    """Each name's forecasts from each origin after its first day: an array of ``days`` days for each choice.

    Adds origin, ``known`` (days before it) and ``outlooks``.
    """
    dated = series.withColumn("origin", F.explode(F.array(*[F.lit(o) for o in origins]))).where("first_day < origin")
    told = dated.join(F.broadcast(seasons), "origin").withColumn("known", F.datediff("origin", "first_day"))
    history = F.transform(
        F.slice("demand", F.lit(1), F.col("known")),
        lambda demand, place: demand / F.get("factors", (F.weekday("first_day") + place) % 7),
    )
    levels = F.array(*[
        F.struct(_level(fading, growing).alias("level"), F.lit(growing).alias("growing"))
        for fading in FADING for growing in GROWING
    ])
    outlook = F.transform("levels", lambda chosen: F.transform(
        F.sequence(F.lit(0), F.lit(days - 1)),
        lambda ahead: chosen["level"]
        * F.pow(1 + chosen["growing"] * F.col("growth"), ahead + 1)
        * F.get("factors", (F.weekday("origin") + ahead) % 7),
    ))
    return told.withColumn("history", history).withColumn("levels", levels).withColumn("outlooks", outlook)


def _best_choices(tried: DataFrame) -> DataFrame:
    """For each start the choice that did best, over all names, on the days just before it."""
    actual = F.slice("demand", F.col("known") + 1, F.lit(TRIED_DAYS))
    errors = F.transform("outlooks", lambda outlook: F.aggregate(
        F.zip_with(outlook, actual, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x
    ))
    sums = F.array(*[F.sum(F.get("errors", F.lit(k))) for k in range(len(FADING) * len(GROWING))])
    by_start = tried.withColumn("errors", errors).groupBy(F.date_add("origin", TRIED_DAYS).alias("origin")).agg(
        sums.alias("sums")
    )
    return by_start.select("origin", (F.array_position("sums", F.array_min("sums")) - 1).cast("int").alias("choice"))


def demand_forecasts(curated: DataFrame, starts: Sequence[dt.date], days: int = 30) -> DataFrame:
    """Transactions expected per category name on each of ``days`` days from each start, beside the actual ones.

    ``yardstick`` is the simplest forecast to compare with: the name's mean on the same
    weekday over the last weeks.  Both depend only on days before the start; days without
    sales count as zero.  Names without a row before a start have no forecast for it, and
    rows without a day are ignored.  A name's days meet in one task, one number each.
    """
    daily = curated.where(F.col("transaction_date").isNotNull()).groupBy("category_name", "transaction_date").agg(
        F.sum("transaction_count").alias("demand")
    )
    filled = every_day(daily, "demand", F.lit(max(starts) + dt.timedelta(days=days - 1)))
    series = filled.groupBy("category_name").agg(
        F.min("transaction_date").alias("first_day"),
        F.sort_array(F.collect_list(F.struct("transaction_date", "demand")))["demand"].cast("array<double>").alias("demand"),
    )
    tried = [start - dt.timedelta(days=TRIED_DAYS) for start in starts]
    seasons = _seasons(filled, [*starts, *tried])
    chosen = _best_choices(_outlooks(series, seasons, tried, TRIED_DAYS))
    # As many choices as starts; a start without earlier weeks takes the first one.
    told = _outlooks(series, seasons, starts, days).join(F.broadcast(chosen), "origin", "left")
    ahead = told.select(
        "*", F.posexplode(F.get("outlooks", F.coalesce("choice", F.lit(0)))).alias("ahead", "predicted")
    )
    same_weekday = F.aggregate(
        F.sequence(F.lit(1), F.lit(WEEKS)), F.lit(0.0),
        lambda total, week: total + F.coalesce(F.get("demand", F.col("known") + F.col("ahead") % 7 - 7 * week), F.lit(0.0)),
    )
    return ahead.select(
        F.col("origin").alias("start"),
        "category_name",
        F.date_add("origin", F.col("ahead")).alias("transaction_date"),
        "predicted",
        (same_weekday / WEEKS).alias("yardstick"),
        F.get("demand", F.col("known") + F.col("ahead")).cast("bigint").alias("actual"),
    )
