"""Tests for retention of intermediate results and old versions. Files from other processes must never be deleted."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    DAY,
    V2,
    at,
    make_new_driver_tables,
    make_price_row,
    collect_rows,
    trip,
    collect_values,
    write_rows,
)
from vouchline.plans.daily import run_day
from vouchline.session import run_concurrently
from vouchline.sources import folders, retention
from vouchline.sources.schemas import INPUT_SCHEMAS, LONG, schema
from vouchline.sources.scratch import (
    CHECKPOINT_SETTING,
    apply_stages,
    materialize,
    materialize_result,
    scratch_scope,
)
from vouchline.sources.stored import KeyedTable, VersionExpiredError
from vouchline.streaming import feeds, pricing

ID_SCHEMA = schema(id=LONG)


@pytest.fixture
def steps(spark):
    """Return a function that counts the intermediate results written during the test that still exist."""
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.glob("step-*"))
    return lambda: len(set(checkpoint_dir.glob("step-*")) - existing_paths)


def list_table_writes(table) -> list[str]:
    return sorted(path.name[7:] for path in Path(table.folder).glob("0*"))


def test_nested_scopes_clean_up_intermediate_results_even_on_failure(spark, steps):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        run_concurrently(spark, lambda: materialize(spark.range(2)))
        with pytest.raises(PySparkException), scratch_scope():
            materialize(
                materialize(spark.range(3)).selectExpr(
                    "if(id = 2, raise_error('lost'), id) AS id"
                )
            )
        assert steps() == 2
        with ThreadPoolExecutor(1) as pool:
            other_thread_df = pool.submit(materialize, spark.range(4)).result()
    assert (steps(), unscoped_df.count(), other_thread_df.count()) == (2, 1, 4)


def test_only_final_materialized_result_is_retained(spark, steps):
    def double_ids(df):
        step_counts.append(steps())
        return materialize(df.selectExpr("2 * id AS id"))

    step_counts = []
    assert collect_values(apply_stages(spark.range(2), [double_ids] * 4), "id") == [
        0,
        16,
    ]
    assert (step_counts, steps()) == ([0, 1, 1, 1], 1)
    assert (
        materialize_result(lambda: double_ids(spark.range(3))).count(),
        steps(),
    ) == (3, 2)


def test_intermediate_results_do_not_accumulate_across_batches(
    spark, store, steps, tmp_path
):
    def process_batch(batch_df, label):
        materialize(batch_df)
        step_counts.append(steps())

    step_counts = []
    for key in range(20):
        write_rows(
            tmp_path / "feed" / f"{key}.parquet", "trip_totals", [make_price_row(key)]
        )
    reader = spark.readStream.schema(INPUT_SCHEMAS["trip_totals"]).option(
        "maxFilesPerTrigger", 1
    )
    feeds.await_queries(
        [
            feeds.for_each_batch(
                reader.parquet(str(tmp_path / "feed")),
                store,
                "test",
                None,
                process_batch,
            ).start()
        ]
    )
    assert (step_counts, steps()) == ([1] * 20, 0)


def test_daily_run_cleans_up_intermediate_results(tables, store, steps):
    run_day(
        tables(**make_new_driver_tables(("ana", "gil@example.com", at("04-02")))),
        store,
        V2,
    )
    assert (collect_values(store.participants.read(), "applicant_id"), steps()) == (
        ["ana"],
        0,
    )


def test_stream_retains_only_state_needed_to_replay_last_batch(spark, store, tmp_path):
    for key in range(4):
        write_rows(
            tmp_path / "trips" / f"{key}.parquet",
            "trips",
            [trip(key, 1, at("04-01") + key * DAY)],
        )
        write_rows(tmp_path / "trip_totals" / f"{key}.parquet", "trip_totals", [])
        streams = (
            feeds.read_feed(spark, tmp_path / name, INPUT_SCHEMAS[name])
            for name in ("trips", "trip_totals")
        )
        feeds.await_queries(pricing.start(*streams, store))
    assert list_table_writes(
        store.table("awaiting_pricing", pricing.ARRIVALS_SCHEMA)
    ) == ["replace-pricing-2", "replace-pricing-3"]


def test_expired_versions_are_removed_and_unreadable_but_keep_their_labels(
    spark, store
):
    table = store.table("numbers", ID_SCHEMA)
    for size, day in enumerate(["mon", "tue", "wed", "thu"], 1):
        table.replace(spark.range(size), day)
        table.append(spark.range(9, 10), f"{day}-late")
    labels = table.labels()
    retention.retain_labels(table, ["mon", "wed"])
    assert list_table_writes(table) == [
        "append-thu-late",
        "append-wed-late",
        "replace-mon",
        "replace-thu",
        "replace-wed",
    ]
    retention.retain_latest_versions(table, 0)
    assert list_table_writes(table) == ["append-thu-late", "replace-thu"]

    reopened = store.table("numbers", ID_SCHEMA)
    reopened.append_once(spark.range(5), "mon-late")
    assert (reopened.labels(), collect_values(reopened.read(), "id")) == (
        labels,
        [0, 1, 2, 3, 9],
    )
    for read_expired in (
        lambda: reopened.written("wed"),
        lambda: reopened.read(before="thu"),
    ):
        with pytest.raises(VersionExpiredError):
            read_expired()


def test_retention_removes_compacted_upserts_and_failed_writes(
    spark, store, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "max_upserts", 1)
    table = store.keyed_table("numbers", ID_SCHEMA, "id")
    table.initialize(spark.range(10))
    with pytest.raises(PySparkException):
        table.append(
            spark.range(1).selectExpr("bigint(raise_error('lost')) AS id"), "failed"
        )
    for key in (10, 11):
        table.append(spark.range(key, key + 1), f"batch-{key}")
    retention.retain_for_replay(table, "batch-11")
    assert (
        table.read(before="batch-11").count(),
        collect_rows(table.written("batch-11")),
    ) == (11, [(11,)])
    retention.retain_for_replay(table, "batch-12")
    assert (list_table_writes(table), table.read().count()) == (
        ["fold-folded", "replace-initial"],
        12,
    )


def test_versions_from_other_processes_are_expired_and_listed_but_not_deleted(
    spark, store
):
    source_table = store.table("ours", ID_SCHEMA)
    table = store.table("theirs", ID_SCHEMA)
    source_table.replace(spark.range(1), "old")
    shutil.copytree(source_table.folder, table.folder)
    table.replace(spark.range(2), "new")
    retention.retain_latest_versions(table, 1)
    folders.remove_own(spark, table.folder)
    assert list_table_writes(table) == ["replace-new", "replace-old"]
    assert store.leftovers() == [f"{table.folder}/000001-replace-old"]
    with pytest.raises(VersionExpiredError):
        table.written("old")
    with pytest.raises(FileExistsError):
        folders.reserve_path(spark, table.folder)
