"""Regional program terms: the trip target, the week limit and the two bonus amounts. Each change adds a version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vouchline.functions.clock import valid_zone_or_null, to_local
from vouchline.operators.relational import first_per_key
from vouchline.settings import Version

# Maps each term, in table order, to the participants column that snapshots it at enrollment.
TERM_SNAPSHOT_COLUMNS = {
    "required_do_num": "conditions_required_do",
    "week_num_limit": "conditions_week_num",
    "amount_granted_godfather": "conditions_amount_granted_godfather",
    "amount_granted_applicant": "conditions_amount_granted_applicant",
    "currency": "currency",
    "currency_factor": "currency_factor",
    "tax_code": "tax_code",
}
TERM_COLUMNS = list(TERM_SNAPSHOT_COLUMNS)


def get_latest_terms(region_config: DataFrame, version: Version) -> DataFrame:
    """Return the latest terms for each region, even if they are future-dated.

    Version 1 returns exactly one row per region and treats a null ``created_at`` as the latest. Version 2 ignores
    rows with a null ``created_at`` and returns all rows tied for the latest.
    """
    if version == Version.V1:
        return first_per_key(
            region_config,
            "region_id",
            [F.desc_nulls_first("created_at"), *TERM_COLUMNS],
        )
    latest = region_config.groupBy("region_id").agg(
        F.max("created_at").alias("created_at")
    )
    return region_config.join(latest, ["region_id", "created_at"], "left_semi").select(
        region_config.columns
    )


def terms_validity_periods(
    region_config: DataFrame, time_zones: DataFrame
) -> DataFrame:
    """Return each dated version's validity period in local time for every ``(region_id, timezone)`` in ``time_zones``.

    ``valid_from`` is inclusive. ``valid_until`` is exclusive, and null for the latest version. Periods never overlap,
    even when clocks go back and a later version takes effect at an earlier local time.
    """
    versions = first_per_key(
        region_config.where("created_at IS NOT NULL"),
        ["region_id", "created_at"],
        TERM_COLUMNS,
    )
    latest_first = Window.partitionBy("region_id", "timezone").orderBy(
        F.desc("created_at")
    )
    return (
        time_zones.join(versions, "region_id")
        .withColumn(
            "valid_from", to_local("created_at", valid_zone_or_null("timezone"))
        )
        .withColumn(
            "valid_until",
            F.min("valid_from").over(
                latest_first.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
