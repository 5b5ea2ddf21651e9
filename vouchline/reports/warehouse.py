"""Data quality checks for warehouse issues that the jobs' inner joins would otherwise hide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.choices import first_matching_label
from vouchline.operators.relational import first_per_key, union_all
from vouchline.operators.trips import completed
from vouchline.sources.tables import Source, Tables

# Maps each foreign key name to its referencing (table, column) and referenced (table, column).
FOREIGN_KEYS = {
    "trip_driver": (("trips", "fk_driver_id"), ("drivers", "sk_driver")),
    "trip_agency": (("trips", "fk_agency_id"), ("agencies", "sk_agency")),
    "trip_region": (("trips", "fk_region_id"), ("regions", "sk_region")),
    "trip_end_state": (("trips", "fk_end_state_id"), ("end_states", "sk_end_state")),
    "trip_pricing": (("trips", "sk_journey"), ("trip_totals", "fk_journey_id")),
    "first_trip_trip": (("first_trips", "sk_journey"), ("trips", "sk_journey")),
    "first_trip_driver": (("first_trips", "fk_driver_id"), ("drivers", "sk_driver")),
    "driver_user": (("drivers", "id_driver"), ("users", "id_user")),
    "driver_application": (
        ("drivers", "fk_applicant_id"),
        ("applications", "sk_applicantdetail"),
    ),
}
INTEGRITY_METRICS = {
    "source_rows": "sources",
    "null_rows": "if(sources_key IS NULL, sources, 0)",
    "orphan_rows": "if(sources_key IS NOT NULL AND targets IS NULL, sources, 0)",
    "multiplied_rows": "if(targets > 1, sources, 0)",
    "matched_pairs": "sources * targets",
}


def check_referential_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that a join on each foreign key would drop or duplicate.

    Avoids the row-level joins by counting each side per join key and multiplying the counts.
    """
    tables = Tables(
        spark,
        source,
        *(table for column_refs in FOREIGN_KEYS.values() for table, _ in column_refs),
    )

    def count_rows_per_key(table: str, column: str, alias: str) -> DataFrame:
        return (
            getattr(tables, table).groupBy(column).count().toDF(f"{alias}_key", alias)
        )

    def compute_metrics(
        fk_name: str, source_ref: tuple[str, str], target_ref: tuple[str, str]
    ) -> DataFrame:
        source_counts = count_rows_per_key(*source_ref, "sources")
        target_counts = count_rows_per_key(*target_ref, "targets")
        key_counts = source_counts.join(
            target_counts, F.expr("sources_key = targets_key"), "left"
        )
        return key_counts.selectExpr(
            f"'{fk_name}' AS link",
            *(
                f"coalesce(sum({expr}), 0) AS {name}"
                for name, expr in INTEGRITY_METRICS.items()
            ),
        )

    return union_all(
        *(
            compute_metrics(fk_name, *column_refs)
            for fk_name, column_refs in FOREIGN_KEYS.items()
        )
    )


def audit_first_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Find drivers whose reported first trip is missing, duplicated or not their earliest completed trip.

    The reported first trip determines the driver's deadline.
    """
    tables = Tables(spark, source, "first_trips", "trips", "end_states")
    trips = (
        completed(tables.trips, tables.end_states)
        .where("fk_driver_id IS NOT NULL AND tm_start_utc_at IS NOT NULL")
        .selectExpr(
            "fk_driver_id",
            "sk_journey AS true_trip",
            "tm_start_utc_at AS true_start_utc",
        )
    )
    reported = tables.first_trips.groupBy("fk_driver_id").agg(
        F.count("*").alias("reported_rows"), F.min("sk_journey").alias("reported_trip")
    )
    audit_checks = {
        "missing": "reported_rows IS NULL",
        "no_completed_trip": "true_trip IS NULL",
        "several_rows": "reported_rows > 1",
        "wrong_trip": "reported_trip != true_trip",
    }
    return (
        reported.join(
            first_per_key(trips, "fk_driver_id", ["true_start_utc", "true_trip"]),
            "fk_driver_id",
            "full",
        )
        .select(
            "fk_driver_id",
            first_matching_label(audit_checks).alias("finding"),
            F.zeroifnull("reported_rows").alias("reported_rows"),
            "reported_trip",
            "true_trip",
            "true_start_utc",
        )
        .where("finding IS NOT NULL")
    )
