"""One-week forecast of completed trips per region.

Each forecast is the product of the weekly total across all regions, the region's share and the weekday's share.
Pooling the total and the weekday seasonality across regions avoids overitting to noise in small regions.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchline.operators.relational import union_all
from vouchline.operators.trips import completed, join_regions
from vouchline.plans.store import ProgramStore
from vouchline.settings import DEFAULT_RUN, Run
from vouchline.sources.scratch import materialize
from vouchline.sources.tables import Source, Tables

log = logging.getLogger(__name__)

HISTORY_DAYS = 28
# Each week has half the weight of the next, and half of the latest week-over-week growth is projected forward.
WEEKLY_DECAY = 0.5
GROWTH_DAMPING = 0.5
# Pseudo-count added to both weeks in the growth ratio, so low trip volumes do not produce a spurious trend.
GROWTH_PRIOR = 200


def daily_counts(tables: Tables) -> DataFrame:
    """Count distinct completed trips per region and local date. All downstream steps use this small aggregate."""
    return (
        join_regions(completed(tables.trips, tables.end_states), tables.regions)
        .where("dt_start_local_at IS NOT NULL")
        .groupBy("region_id", F.col("dt_start_local_at").alias("trip_date"))
        .agg(F.count_distinct("sk_journey").alias("trips"))
    )


def forecast_week(counts: DataFrame, regions: DataFrame, start_date: date) -> DataFrame:
    """Forecast seven days from ``start_date`` using only earlier dates, with ``recent_mean`` as a baseline."""
    days_ago = F.date_diff(F.lit(start_date), "trip_date")
    date_spine = regions.withColumn(
        "days_ago", F.explode(F.sequence(F.lit(1), F.lit(HISTORY_DAYS)))
    )
    history = union_all(
        date_spine,
        counts.withColumn("days_ago", days_ago).where(
            days_ago.between(1, HISTORY_DAYS)
        ),
    )
    weekday_totals = (
        history.fillna(0, "trips")
        .withColumn("weeks_ago", F.expr("(days_ago - 1) DIV 7"))
        .groupBy(
            "region_id",
            F.date_add(F.lit(start_date), F.pmod(-F.col("days_ago"), 7)).alias(
                "forecast_date"
            ),
        )
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(F.col("trips") * F.pow(F.lit(WEEKLY_DECAY), "weeks_ago")).alias(
                "recent"
            ),
            F.expr("sum(if(weeks_ago = 0, trips, 0)) AS last_week"),
            F.expr("sum(if(weeks_ago = 1, trips, 0)) AS week_before"),
        )
    )
    overall, by_region, by_weekday = (
        Window.partitionBy(*keys) for keys in ([], ["region_id"], ["forecast_date"])
    )
    last_week = F.sum("last_week").over(overall)
    growth = (last_week + GROWTH_PRIOR) / (
        F.sum("week_before").over(overall) + GROWTH_PRIOR
    )
    region_share = F.try_divide(
        F.sum("recent").over(by_region), F.sum("recent").over(overall)
    )
    weekday_share = F.try_divide(
        F.sum("trips").over(by_weekday), F.sum("trips").over(overall)
    )
    return weekday_totals.select(
        "region_id",
        "forecast_date",
        F.zeroifnull(
            last_week * growth**GROWTH_DAMPING * region_share * weekday_share
        ).alias("predicted"),
        (F.sum("trips").over(by_region) / HISTORY_DAYS).alias("recent_mean"),
    ).join(regions, "region_id", "left_semi")


def regional_trip_forecast(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Forecast the next seven days per region and backtest on the last full calendar week.

    The backtest errors of the model and the recent-mean baseline are stored in ``forecast_quality``.
    """
    counts = materialize(
        daily_counts(Tables(spark, source, "trips", "regions", "end_states"))
    )
    backtest_start = run.today - timedelta(days=run.today.weekday() + 7)
    regions = (
        counts.where(F.col("trip_date") < backtest_start).select("region_id").distinct()
    )
    backtest = (
        forecast_week(counts, regions, backtest_start)
        .join(
            counts.withColumnRenamed("trip_date", "forecast_date"),
            ["region_id", "forecast_date"],
            "left",
        )
        .selectExpr("*", "'test' AS split", "coalesce(trips, 0) AS actual")
    )
    future = forecast_week(counts, regions, run.today).withColumn(
        "split", F.lit("future")
    )
    forecasts = materialize(union_all(backtest, future))
    errors = forecasts.selectExpr(
        "sum(actual) AS actual",
        "sum(abs(predicted - actual)) AS model_error",
        "sum(abs(recent_mean - actual)) AS mean_error",
    )
    metrics = ProgramStore(spark, store_dir).publish("forecast_quality", errors)
    log.info("absolute forecast error in the test week: %s", metrics.first().asDict())
    return forecasts.select(
        "region_id", "forecast_date", "split", "actual", "predicted"
    )
