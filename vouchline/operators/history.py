"""Track the history of the participants table as validity periods (SCD Type 2).

Rows have no key, so a *record* is every column except the update timestamps, which change on each refresh; ``copies``
counts its duplicates. A period runs from the first snapshot with that count to the first with a different one. A null
``valid_from`` denotes the program's initial table, and a null ``valid_to`` denotes a period that is still open.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchline.functions.clock import timestamp_literal
from vouchline.operators.relational import repeated, union_all
from vouchline.sources.schemas import LONG, PARTICIPANTS_SCHEMA, TIMESTAMP_NTZ, schema

TRACKED_COLUMNS = [
    name
    for name in PARTICIPANTS_SCHEMA.names
    if name not in ("updated_at_utc", "updated_at_local")
]
PERIODS_SCHEMA = schema(
    StructType([PARTICIPANTS_SCHEMA[name] for name in TRACKED_COLUMNS]),
    copies=LONG,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
)


def changed_periods(
    periods: DataFrame, snapshot: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Return the periods that ``snapshot`` closes or opens. Unchanged records produce no rows.

    A single aggregation compares both tables, so the comparison is null-safe and copies are counted before the shuffle.
    The grouping key is one struct, which Spark copies and compares as a block instead of column by column. Only a
    record's latest period is used, so ``periods`` may contain both the open and the closed row of the same period.
    """
    effective_at = (
        F.lit(None).cast(TIMESTAMP_NTZ) if as_of is None else timestamp_literal(as_of)
    )
    period_start = F.when(
        F.isnotnull("copies"), F.coalesce("valid_from", timestamp_literal(datetime.min))
    )
    is_open = F.isnull(F.max("valid_to")) | (F.max("valid_to") <= F.max("valid_from"))
    changed_records = (
        union_all(
            periods, snapshot.select(*TRACKED_COLUMNS, F.lit(True).alias("is_present"))
        )
        .groupBy(F.struct(*TRACKED_COLUMNS).alias("record"))
        .agg(
            F.zeroifnull(F.when(is_open, F.max_by("copies", period_start))).alias(
                "held"
            ),
            F.max("valid_from").alias("since"),
            F.count("is_present").alias("present"),
        )
        .where("held != present")
    )
    closed_period = _period(F.col("held"), F.col("since"), effective_at)
    new_period = _period(
        F.col("present"), effective_at, F.lit(None).cast(TIMESTAMP_NTZ)
    )
    changes = changed_records.select(
        "record", F.inline(F.array(closed_period, new_period))
    )
    return changes.where("copies > 0").select(
        "record.*", "copies", "valid_from", "valid_to"
    )


def snapshot_as_of(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the latest snapshot at or before ``as_of``, including duplicate records."""
    has_started = F.isnull("valid_from") | (
        F.col("valid_from") <= timestamp_literal(as_of)
    )
    has_not_ended = F.isnull("valid_to") | (
        F.col("valid_to") > timestamp_literal(as_of)
    )
    return repeated(periods.where(has_started & has_not_ended), "copies").select(
        TRACKED_COLUMNS
    )


def merge_periods(periods: DataFrame) -> DataFrame:
    """Compact the history into the fewest equivalent periods after an update has made some records identical.

    Each window partition has one row per change in the record's copy count, however many records were merged into it.
    """
    deltas = F.array(
        F.struct(F.col("valid_from").alias("time"), F.col("copies").alias("gain")),
        F.struct(
            F.col("valid_to").alias("time"),
            F.nvl2("valid_to", -F.col("copies"), F.lit(0)).alias("gain"),
        ),
    )
    window = Window.partitionBy(TRACKED_COLUMNS).orderBy(F.asc_nulls_first("time"))
    period = _period(
        F.sum("gain").over(window), F.col("time"), F.lead("time").over(window)
    )
    changes = (
        periods.select(*TRACKED_COLUMNS, F.inline(deltas))
        .groupBy(*TRACKED_COLUMNS, "time")
        .agg(F.sum("gain").alias("gain"))
    )
    return (
        changes.where("gain != 0")
        .withColumn("period", period)
        .select(*TRACKED_COLUMNS, "period.*")
        .where("copies > 0")
    )


def with_period_ids(periods: DataFrame) -> DataFrame:
    """Add ``period_id``, a hash of the record and ``valid_from``, used as the key when the period is later closed."""
    serialized_key = F.to_json(
        F.array(
            *(F.col(name).cast("string") for name in (*TRACKED_COLUMNS, "valid_from"))
        )
    )
    return periods.withColumn("period_id", F.unhex(F.sha2(serialized_key, 256)))


def _period(copies: Column, valid_from: Column, valid_to: Column) -> Column:
    return F.struct(
        copies.alias("copies"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
    )
