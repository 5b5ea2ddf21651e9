"""K-means segmentation of drivers by activity pattern."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vouchline.operators.trips import flag_completed
from vouchline.plans.store import ProgramStore
from vouchline.session import run_concurrently
from vouchline.sources.literals import create_local_df
from vouchline.sources.schemas import DOUBLE, STRING, schema
from vouchline.sources.scratch import materialize_with_metrics
from vouchline.sources.tables import Source, Tables

# Each feature is a SQL aggregate over a driver's active days.
FEATURES = {
    "log_days": "ln(count(*))",
    "log_rows_per_day": "ln(sum(trip_rows) / count(*))",
    "weekend_share": "sum(if(weekday(dt_start_local_at) >= 5, trip_rows, 0)) / sum(trip_rows)",
    "completed_share": "sum(completed_rows) / sum(trip_rows)",
}
# One row per feature: its unit-variance scale factor and each segment's centroid coordinate after scaling.
SEGMENT_MODEL_SCHEMA = schema(feature=STRING, scale=DOUBLE, centres=ArrayType(DOUBLE))

SEEDS = (1, 2, 3)
DRIVERS_PER_TASK = 1_000_000
MIN_TASKS = 8
DECIMALS = 6


def build_driver_features(tables: Tables) -> DataFrame:
    """Compute the clustering features for each driver key."""
    valid_trips = tables.trips.dropna(subset=["fk_driver_id", "dt_start_local_at"])
    return (
        flag_completed(valid_trips, tables.end_states)
        .groupBy("fk_driver_id", "dt_start_local_at")
        .agg(
            F.count("*").alias("trip_rows"),
            F.count_if("is_completed").alias("completed_rows"),
        )
        .groupBy("fk_driver_id")
        .agg(*(F.expr(expr).alias(name) for name, expr in FEATURES.items()))
    )


def fit_centroids(
    features: DataFrame, n_drivers: int, scales: dict[str, float], n_segments: int
) -> list[list[float]]:
    """Run k-means once per seed and return the sorted centroids of the lowest-cost model.

    K-means initialization depends on partitioning and row order, so the input is first repartitioned and sorted to
    make the result deterministic.
    """
    if not any(scales.values()):
        return [[0.0] * len(scales)]
    scaled_vector = array_to_vector(
        F.array(*(F.col(name) * scale for name, scale in scales.items()))
    )
    n_partitions = max(math.ceil(n_drivers / DRIVERS_PER_TASK), MIN_TASKS)
    vectors = (
        features.repartition(n_partitions, "fk_driver_id")
        .sortWithinPartitions("fk_driver_id")
        .select(scaled_vector.alias("features"))
    )
    fit_tasks = (
        partial(KMeans(k=n_segments, seed=seed, maxIter=40, tol=0.01).fit, vectors)
        for seed in SEEDS
    )
    models = run_concurrently(features.sparkSession, *fit_tasks)
    best_model = min(
        models,
        key=lambda model: round(model.summary.trainingCost / n_drivers, DECIMALS),
    )
    return sorted(
        centroid.round(DECIMALS).tolist() for centroid in best_model.clusterCenters()
    )


def nearest_segment(model: DataFrame) -> Column:
    """Return a column with the index of the nearest centroid in the stored model."""
    model_rows = sorted(model.collect())
    distances = [
        " + ".join(
            f"pow({row.feature} * double({row.scale}) - double({row.centres[segment]}), 2)"
            for row in model_rows
        )
        for segment in range(len(model_rows[0].centres))
    ]
    distance_array = f"array({', '.join(distances)})"
    return F.expr(
        f"int(array_position({distance_array}, array_min({distance_array})) - 1)"
    )


def driver_segments(
    spark: SparkSession, source: Source, store_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Return each driver's activity features and segment, for targeting terms and campaigns."""
    stddevs = {name: F.round(F.stddev_pop(name), DECIMALS) for name in FEATURES}
    features, metrics = materialize_with_metrics(
        build_driver_features(Tables(spark, source, "trips", "end_states")),
        drivers=F.count("*"),
        **stddevs,
    )
    scales = {name: 1 / metrics[name] if metrics[name] else 0.0 for name in FEATURES}
    centroids = fit_centroids(features, metrics["drivers"], scales, segments)
    rows = [
        (name, scales[name], [centroid[axis] for centroid in centroids])
        for axis, name in enumerate(FEATURES)
    ]
    model = ProgramStore(spark, store_dir).publish(
        "segment_model", create_local_df(spark, rows, SEGMENT_MODEL_SCHEMA)
    )
    return features.withColumn("segment", nearest_segment(model))
