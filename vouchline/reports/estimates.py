"""Approximate aggregations using sketches: a single pass, bounded memory per group and minimal shuffle."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchline.functions.clock import seconds_between, week_start
from vouchline.functions.text import normalize_email
from vouchline.operators.trips import completed, join_regions
from vouchline.plans.store import ProgramStore
from vouchline.settings import DEFAULT_RUN, Run
from vouchline.sources.tables import Source, Tables

# Theta sketches with standard errors of 0.8% and 0.4%. Unlike Spark's HLL sketches, they support intersection, and
# their estimates depend only on the set of drivers, not on row order or merge order.
DAILY_PRECISION = 14
OVERLAP_PRECISION = 16
# A rank error of at most 0.01%.
QUANTILE_ACCURACY = 10_000

GRAINS = ["region_week", "region", "week", "all"]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_driver_sketches(tables: Tables) -> DataFrame:
    """Build a mergeable theta sketch of the drivers who completed a trip, per region and local date."""
    return (
        _get_completed_driver_trips(tables)
        .where("dt_start_local_at IS NOT NULL")
        .groupBy("region_id", F.col("dt_start_local_at").alias("trip_date"))
        .agg(
            F.count("*").alias("trip_rows"),
            F.theta_sketch_agg("fk_driver_id", DAILY_PRECISION).alias("drivers"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up ``build_daily_driver_sketches`` output to active drivers per region-week, region, week and overall."""
    return (
        sketches.withColumn("week_start", week_start("trip_date"))
        .cube("region_id", "week_start")
        .agg(
            F.lit(GRAINS)[F.grouping_id().cast("int")].alias("grain"),
            F.sum("trip_rows").alias("trip_rows"),
            F.theta_sketch_estimate(
                F.theta_union_agg("drivers", DAILY_PRECISION)
            ).alias("active_drivers"),
        )
        .select("grain", "region_id", "week_start", "trip_rows", "active_drivers")
    )


def estimate_active_drivers(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active drivers at four grains, storing the daily sketches for later rollups."""
    sketches = build_daily_driver_sketches(
        Tables(spark, source, "trips", "regions", "end_states")
    )
    return roll_up_sketches(
        ProgramStore(spark, store_dir).publish("driver_sketches", sketches)
    )


def estimate_load_delay(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate load delay percentiles in seconds per region, and count trips delayed beyond the lookback window."""
    tables = Tables(spark, source, "trips", "regions")
    lookback_seconds = int(timedelta(days=run.lookback_days).total_seconds())
    quantiles = F.percentile_approx(
        "delay", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_regions(tables.trips.where("tm_start_utc_at IS NOT NULL"), tables.regions)
        .withColumn("delay", seconds_between("tm_start_utc_at", "tm_loaded_utc_at"))
        .groupBy("region_id")
        .agg(
            F.count("*").alias("trip_rows"),
            F.count_if(F.col("delay") > lookback_seconds).alias("over_four_days"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_frequent_codes(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter invitation codes: all with a relative frequency of at least ``share``, none below half that.

    Tracking ``20 / share`` codes bounds the error at ``share / 5``, so the threshold safely separates the two groups.
    """
    codes = Tables(spark, source).applications.select(
        normalize_email("ds_driver_invitation_code").alias("code")
    )
    return (
        codes.where("code != ''")
        .selectExpr(
            f"approx_top_k(code, {round(2 / share)}, {round(20 / share)}) AS top",
            "count(*) AS total_codes",
        )
        .selectExpr("inline(top) AS (invitation_code, estimated_uses)", "total_codes")
        .where(F.col("estimated_uses") >= F.col("total_codes") * share * 0.75)
    )


def estimate_region_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate driver overlap for each pair of regions, since drivers can enroll in one region and drive in another.

    The self-join uses one sketch per region rather than driver-level rows, so it does not grow with trip volume.
    """
    sketches = (
        _get_completed_driver_trips(
            Tables(spark, source, "trips", "regions", "end_states")
        )
        .groupBy("region_id")
        .agg(F.theta_sketch_agg("fk_driver_id", OVERLAP_PRECISION).alias("sketch"))
        .withColumn("position", F.row_number().over(Window.orderBy("region_id")))
    )
    left = sketches.selectExpr("region_id AS region_a", "sketch AS a", "position")
    right = sketches.selectExpr(
        "region_id AS region_b",
        "sketch AS b",
        "explode(sequence(0, position - 1)) AS position",
    )
    return left.join(right.hint("shuffle_merge"), "position").selectExpr(
        "region_a",
        "region_b",
        "theta_sketch_estimate(a) AS drivers_a",
        "theta_sketch_estimate(b) AS drivers_b",
        "theta_sketch_estimate(theta_intersection(a, b)) AS shared_drivers",
    )


def _get_completed_driver_trips(tables: Tables) -> DataFrame:
    return join_regions(
        completed(tables.trips, tables.end_states), tables.regions
    ).where("fk_driver_id IS NOT NULL")
