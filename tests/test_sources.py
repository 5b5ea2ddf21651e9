import uuid
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    at,
    make_input_df,
    participant,
    collect_rows,
    trip,
    collect_values,
    write_tables,
)
from vouchline import Run, Tables, locations
from vouchline.plans.trip_tables import load_trip_extract
from vouchline.sources.delimited import write_extract
from vouchline.sources.jdbc import Database, DatabaseTable
from vouchline.sources.literals import create_local_df
from vouchline.sources.schemas import (
    DATE,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    TRIPS_SCHEMA,
    SchemaMismatchError,
    schema,
)
from vouchline.sources.scratch import materialize, get_scratch_root
from vouchline.sources.stored import KeyedTable, StoredTable

SCORE_SCHEMA = schema(name=STRING, score=INT)
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a "quoted", text',
    "line\nbreak\r\n",
    "back\\",
    "\\N",
    "null",
    "#1",
    "李😀",
    "x" * 40_000,
]


def make_in_memory_database() -> Database:
    return Database(f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true")


@pytest.fixture
def pairs(spark):
    return lambda **scores: create_local_df(spark, scores.items(), SCORE_SCHEMA)


def test_read_returns_latest_overwrite_plus_later_appends(spark, pairs, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCORE_SCHEMA)
    assert collect_rows(table.read()) == []
    table.initialize(pairs(a=1))
    table.initialize(pairs(ignored=0))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("score", F.lit(2)), "doubled")
    table.append_once(pairs(b=3), "monday")
    table.append_once(pairs(ignored=0), "monday")
    table.append_new(pairs(b=0, c=4), "name", "tuesday")
    table.compact()
    assert collect_rows(table.read()) == [("a", 2), ("b", 3), ("c", 4)]
    assert collect_rows(table.read(before="tuesday")) == [("a", 2), ("b", 3)]
    assert collect_rows(table.written("tuesday")) == [("c", 4)]
    assert collect_rows(snapshot_df) == [("a", 1)]


def test_failed_write_is_not_visible_to_readers(spark, pairs, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCORE_SCHEMA)
    table.replace(pairs(a=1))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "'b' AS name", "if(id = 99, raise_error('lost'), 0) AS score"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "broken")
    assert (collect_rows(table.read()), table.labels()) == ([("a", 1)], {"full"})


def test_label_with_path_traversal_is_rejected(spark, pairs, tmp_path):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, str(tmp_path), SCORE_SCHEMA).append(
            pairs(a=1), "x/../../elsewhere"
        )


def test_keyed_table_applies_upserts_and_deletes(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCORE_SCHEMA, ["name"])
    table.initialize(pairs(a=1, b=1, c=1, d=1))
    table.append(pairs(b=2, e=2), "first")
    table.append(pairs(b=3, c=None), "second", remove=pairs(c=0, d=0))
    expected = [("a", 1), ("b", 3), ("c", None), ("e", 2)]
    assert collect_rows(table.read()) == expected
    assert collect_rows(table.read_keys(pairs(b=0, d=0))) == [("b", 3)]
    assert collect_rows(table.read_keys(pairs(b=0, d=0), before="second")) == [
        ("b", 2),
        ("d", 1),
    ]
    table.compact()
    assert collect_rows(table.read()) == expected


def test_keyed_table_compacts_after_max_upserts(spark, pairs, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "max_upserts", 2)
    table = KeyedTable(spark, str(tmp_path), SCORE_SCHEMA, ["name"])
    for score in (1, 2, 3):
        table.append(pairs(a=score), f"batch-{score}")
    assert len(table.read().inputFiles()) == 1
    assert (collect_rows(table.read()), collect_rows(table.read(before="batch-3"))) == (
        [("a", 3)],
        [("a", 2)],
    )


def test_compacting_small_upserts_does_not_rewrite_large_base(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "max_upserts", 1)
    table = KeyedTable(spark, str(tmp_path), SCORE_SCHEMA, ["name"])
    table.initialize(pairs(**dict.fromkeys("abcdefgh", 0)))
    table.append(pairs(a=1), "first", remove=pairs(b=0, c=0))
    table.append(pairs(a=2), "second")
    table.append(pairs(c=3), "third")
    commit_dirs = {Path(file).parent.name[7:] for file in table.read().inputFiles()}
    assert commit_dirs == {"replace-initial", "fold-folded", "append-third"}
    assert collect_rows(table.read()) == [
        ("a", 2),
        ("c", 3),
        *((name, 0) for name in "defgh"),
    ]
    assert collect_rows(table.read_keys(pairs(a=0, b=0, c=0), before="third")) == [
        ("a", 2)
    ]


def test_input_location_can_be_overridden_per_table(spark, tmp_path):
    default_dir = write_tables(tmp_path / "usual")
    override_dir = write_tables(tmp_path / "other", participants=[participant("ana")])
    tables = Tables(
        spark,
        locations(default_dir, participants=override_dir / "participants.parquet"),
    )
    assert (tables.participants.count(), tables.regions.count()) == (1, 4)
    with pytest.raises(ValueError, match="no such input table: tirps"):
        locations(default_dir, tirps=override_dir)


def test_run_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="UTC"):
        Run(datetime(2024, 4, 5, tzinfo=UTC))


def test_intermediate_results_are_written_to_checkpoint_dir(spark, pairs):
    (file,) = materialize(pairs(a=1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


def test_extract_round_trip_preserves_all_values(spark, store, tmp_path):
    start = at("03-10 02:30:00.000001")
    trips_df = make_input_df(
        spark,
        "trips",
        [
            trip(key, None, start, alerts=text, id_journey=text)
            for key, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    write_extract(trips_df, str(tmp_path / "extract"))
    assert collect_rows(
        load_trip_extract(spark, str(tmp_path / "extract"), store.folder)
    ) == [(*row, "loaded") for row in collect_rows(trips_df)]


def test_malformed_records_are_quarantined_with_raw_text(spark, store, tmp_path):
    # Intentionally malformed records: an invalid timestamp, a non-numeric key, and too few fields.
    malformed_records = [
        '2,b,1,1,1,4,2024-04-01,soon,"x,\ny",2024-04-01 11:00:00',
        "three,c,1,1,1,4,,,,2024-04-01 11:00:00",
        "4,d",
    ]
    lines = [
        ",".join(TRIPS_SCHEMA.names),
        "1,a,1,1,1,4,2024-04-01,,,2024-04-01 11:00:00",
        *malformed_records,
    ]
    (tmp_path / "trips.csv").write_text("\n".join(lines) + "\n")
    result = load_trip_extract(spark, str(tmp_path / "trips.csv"), store.folder)
    assert collect_rows(result, "id_journey", "status") == [
        ("a", "loaded"),
        *((name, "quarantined") for name in "bcd"),
    ]
    assert collect_values(
        store.table("malformed_trips", schema(raw_record=STRING)).read(), "raw_record"
    ) == sorted(malformed_records)


def test_extract_with_mismatched_header_is_rejected(spark, store, tmp_path):
    (tmp_path / "trips.csv").write_text(",".join(reversed(TRIPS_SCHEMA.names)) + "\n")
    with pytest.raises(Exception, match="header"):
        load_trip_extract(spark, str(tmp_path / "trips.csv"), store.folder)


@pytest.mark.parametrize("split_by", [None, "score", "on_day", "at_time"])
def test_jdbc_round_trip_returns_each_row_exactly_once(spark, split_by):
    table_schema = schema(SCORE_SCHEMA, on_day=DATE, at_time=TIMESTAMP_NTZ)
    rows = [
        (text, day, date(2024, 3, day), datetime(2024, 3, day, 2, 30, 0, 7))
        for day, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    df = create_local_df(spark, [*rows, ("undated", None, None, None)], table_schema)
    database = make_in_memory_database()
    database.append(df, "scores")
    database.replace_table(df, "scores")
    assert collect_rows(
        database.read_table(spark, "scores", table_schema, split_by)
    ) == collect_rows(df)


def test_jdbc_input_validates_schema_and_does_not_push_down_string_filters(
    spark, tmp_path
):
    database = make_in_memory_database()
    rows = [participant("ana"), participant("bob", state="on_time ")]
    database.replace_table(make_input_df(spark, "participants", rows), "people")
    people_table = DatabaseTable(database, "people")
    tables = Tables(
        spark, locations(tmp_path, participants=people_table, regions=people_table)
    )
    in_progress_df = tables.participants.where("state = 'on_time' AND do_num < 5")
    assert collect_values(in_progress_df, "applicant_id") == ["ana"]
    assert (
        "PushedFilters: [*IsNotNull(do_num), *LessThan(do_num,5)]"
        in in_progress_df._jdf.queryExecution().toString()
    )
    with pytest.raises(
        SchemaMismatchError, match="sk_region should be bigint but is missing"
    ):
        tables.require(["regions"])
