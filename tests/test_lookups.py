"""Tests that lookup cost scales with the batch size or the number of requested keys, not the table size."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    V1,
    V2,
    at,
    driver,
    make_new_driver_tables,
    participant,
    collect_rows,
    trip,
    collect_values,
    write_rows,
    write_tables,
)
from vouchline import Tables
from vouchline.operators import dimensions, progress
from vouchline.operators.prefilter import bloom_prefilter
from vouchline.plans.daily import catch_up
from vouchline.sources import scratch
from vouchline.sources.bucketed import ROWS_PER_BUCKET_SETTING, BucketedTable
from vouchline.sources.schemas import INPUT_SCHEMAS, LONG, STRING, schema
from vouchline.sources.stored import KeyedTable
from vouchline.streaming import enrollment, feeds
from vouchline.streaming import progress as live
from vouchline.streaming.invitations import InvitationIndex

SCORE_SCHEMA = schema(name=STRING, score=LONG)


def scores(spark, start: int, end: int, score: int) -> DataFrame:
    return spark.range(start, end).selectExpr(
        "md5(string(id)) AS name", f"{score}L AS score"
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the query and return the number of rows written by the deepest shuffle that outputs the column."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
    *_, shuffle = (
        node
        for node in nodes
        if node.nodeName() == "Exchange" and column in node.output().toString()
    )
    return shuffle.metrics().apply("shuffleRecordsWritten").value()


@pytest.fixture
def opened(monkeypatch) -> set[str]:
    """Record the input files of all subsequent intermediate results and bucketed writes."""
    input_files = set()
    original_store = scratch._store

    def record_input_files(df: DataFrame, *args) -> DataFrame:
        input_files.update(df.inputFiles())
        return original_store(df, *args)

    monkeypatch.setattr(scratch, "_store", record_input_files)
    return input_files


def test_bucketed_table_matches_keyed_table_and_adopts_its_files(
    spark, configured, tmp_path, monkeypatch
):
    configured({ROWS_PER_BUCKET_SETTING: "20"})
    monkeypatch.setattr(KeyedTable, "max_upserts", 2)
    baseline, to_migrate = (
        KeyedTable(spark, str(tmp_path / name), SCORE_SCHEMA, ["name"])
        for name in ("plain", "other")
    )
    bucketed = BucketedTable(spark, to_migrate.folder, SCORE_SCHEMA, ["name"])
    for initial_table, table in ((baseline, baseline), (to_migrate, bucketed)):
        initial_table.initialize(scores(spark, 0, 300, 0))
        table.append(
            scores(spark, 250, 350, 1), "first", remove=scores(spark, 0, 10, 0)
        )
        table.append(scores(spark, 0, 0, 2), "empty")
        table.append(scores(spark, 5, 15, 3), "third")
    assert collect_rows(bucketed.read()) == collect_rows(baseline.read())
    for keys_df, before in (
        (scores(spark, 3, 7, 0), None),
        (scores(spark, 0, 400, 0), "third"),
    ):
        assert (
            collect_rows(bucketed.read_keys(keys_df, before))
            == collect_rows(baseline.read_keys(keys_df, before))
            != []
        )
    assert bucketed.read_keys(scores(spark, 0, 0, 0)).isEmpty()


def test_small_trip_batch_reads_only_matching_buckets(
    spark, configured, tables, store, tmp_path, opened
):
    configured({ROWS_PER_BUCKET_SETTING: "20"})
    names = [f"driver{key}" for key in range(300)]
    inputs = tables(
        participants=list(map(participant, names)),
        drivers=list(map(driver, range(300), names)),
    )
    write_rows(
        tmp_path / "feed" / "0.parquet",
        "trips",
        [trip(key, key, at("04-01")) for key in (0, 99)],
    )
    feeds.await_queries(
        live.start(
            feeds.read_feed(spark, tmp_path / "feed", INPUT_SCHEMAS["trips"]),
            inputs,
            store,
        )
    )
    progress_table = live.live_progress(store)
    assert len(list(Path(progress_table.folder).glob("*roster/bucket=*"))) == 16
    assert 1 <= sum("live_progress" in file for file in opened) <= 2
    assert collect_values(
        progress_table.read().where("valid_trips = 1"), "applicant_id"
    ) == ["driver0", "driver99"]


def test_small_first_trip_batch_prunes_index_buckets_and_skips_account_tables(
    spark, configured, store, tmp_path, opened
):
    configured({ROWS_PER_BUCKET_SETTING: "20"})
    rows = make_new_driver_tables(
        *((f"driver{key}", "gil@example.com", at("04-01")) for key in range(300))
    )
    inputs = Tables(
        spark,
        write_tables(
            tmp_path / "warehouse", **rows, participants=[participant("driver2")]
        ),
    )
    for batch_id, batch in enumerate(
        [rows["first_trips"][:1], rows["first_trips"][1:3]]
    ):
        opened.clear()
        write_rows(tmp_path / "feed" / f"{batch_id}.parquet", "first_trips", batch)
        feed = feeds.read_feed(spark, tmp_path / "feed", INPUT_SCHEMAS["first_trips"])
        feeds.await_queries(enrollment.start(feed, inputs, store, V2))
    assert not {Path(file).stem for file in opened} & {
        "users",
        "drivers",
        "applications",
        "participants",
    }
    bucket_files = [file for file in opened if "open_invitations" in file]
    assert 0 < spark.read.parquet(*bucket_files).count() < 60
    assert collect_values(store.streamed_enrollments.read(), "applicant_id") == [
        "driver0",
        "driver1",
    ]


def test_stale_index_is_skipped_then_rebuilt_once_inputs_are_stable(
    spark, tables, store, tmp_path
):
    ana, bob = ((name, "gil@example.com", at("04-01")) for name in ("ana", "bob"))
    inputs = Tables(spark, write_tables(tmp_path, **make_new_driver_tables(ana)))
    index = InvitationIndex(store, inputs)
    assert index.catch_up(inputs) and index.catch_up(inputs.reopened())
    assert len(index.table.commits()) == 1

    write_tables(tmp_path, **make_new_driver_tables(ana, bob))
    assert [index.catch_up(inputs.reopened()) for _ in range(2)] == [False, True]
    assert collect_values(index.table.read(), "applicant_id") == ["ana", "bob"]
    store.participants.initialize(
        tables(participants=[participant("ana")]).participants
    )
    assert [index.catch_up(inputs.reopened()) for _ in range(2)] == [False, True]
    assert collect_values(index.table.read(), "applicant_id") == ["bob"]
    assert len(list(Path(index.table.folder).glob("0*"))) == 1
    assert not InvitationIndex(store, tables()).catch_up(tables())


def test_staging_prefilters_prices_before_shuffle(
    spark, configured, data_dir, monkeypatch
):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    inputs = Tables(spark, data_dir / "sf0.01")
    prefiltered_df = progress.stage_trips(inputs, inputs.participants)
    monkeypatch.setattr(progress, "is_broadcast_anyway", lambda df: True)
    baseline_df = progress.stage_trips(inputs, inputs.participants)
    prefiltered_count, baseline_count = (
        count_shuffled_rows(df, "ds_pricing_source")
        for df in (prefiltered_df, baseline_df)
    )
    assert baseline_count == inputs.trip_totals.count()
    assert (
        0
        < prefiltered_count
        < baseline_df.count() + 0.02 * baseline_count
        < baseline_count / 3
    )
    assert collect_rows(prefiltered_df) == collect_rows(baseline_df)


@pytest.mark.parametrize(
    ("limit", "most_others"), [("1000000", 0.02), ("1000", 0.6), ("0", 1)]
)
@pytest.mark.parametrize("key", ["id * 4096", "md5(string(id))"])
def test_bloom_prefilter_has_no_false_negatives_across_key_types_and_sizes(
    spark, configured, key, limit, most_others
):
    configured({dimensions.BROADCAST_LIMIT_SETTING: limit})
    df = spark.range(-10_000, 10_000).selectExpr("id AS filter_block", f"{key} AS key")
    filtered_df = bloom_prefilter(
        df, "key", df.where("filter_block % 10 = 0").select("key")
    )
    match_counts = Counter(
        row_id % 10 == 0 for row_id in collect_values(filtered_df, "filter_block")
    )
    assert match_counts[True] == 2_000 and match_counts[False] <= most_others * 18_000
    assert bloom_prefilter(df, "key", df.select("key").limit(0)).isEmpty()


def test_catch_up_above_broadcast_limit_samples_trips_once(
    configured, tables, store, monkeypatch
):
    configured({dimensions.BROADCAST_LIMIT_SETTING: "0"})
    samples = []
    original_hot_keys = dimensions.hot_keys
    monkeypatch.setattr(
        dimensions,
        "hot_keys",
        lambda *args: samples.append(original_hot_keys(*args)) or samples[-1],
    )
    trips = [
        trip(key, 1, at("04-01") if key % 2 else at("04-04 12:00"))
        for key in range(2_000)
    ]
    inputs = tables(
        participants=[participant("fleet")], drivers=[driver(1, "fleet")], trips=trips
    )
    catch_up(inputs, store, V1, date(2024, 4, 4), date(2024, 4, 5))
    assert (samples, collect_values(store.participants.read(), "do_num")) == (
        [[1]],
        [2_000],
    )
    assert (
        inputs.replacing(trips=tables().trips)
        .statistics["trips"]
        .hot_keys("fk_driver_id")
        == []
    )
