"""Tests that shuffle volume for keyed table lookups and reads scales with the number of changed rows."""

import pytest

from tests.shuffles import FORCE_SHUFFLE_CONF, rows_per_shuffle
from tests.support import collect_rows
from vouchline.operators.dimensions import BROADCAST_LIMIT_SETTING
from vouchline.operators.prefilter import bloom_anti_join
from vouchline.sources.schemas import LONG, schema


def test_sparse_upserts_shuffle_few_stored_rows(spark, configured, store):
    configured(FORCE_SHUFFLE_CONF)
    table = store.keyed_table("scores", schema(id=LONG, score=LONG), "id")
    table.initialize(spark.range(10_000).selectExpr("id", "0L AS score"))
    updates_df = spark.range(0, 10_000, 100).selectExpr("id", "1L AS score")
    assert max(rows_per_shuffle(table.read_keys(updates_df), "score")) < 300
    assert collect_rows(table.read_keys(updates_df)) == [
        (key, 0) for key in range(0, 10_000, 100)
    ]

    table.append(updates_df, "corrected", remove=spark.range(1, 2))
    assert max(rows_per_shuffle(table.read(), "score")) < 300
    assert collect_rows(table.read()) == [
        (key, int(key % 100 == 0)) for key in range(10_000) if key != 1
    ]


@pytest.mark.parametrize("limit", ["1000000", "0"])
def test_bloom_anti_join_is_exact_for_null_and_duplicate_keys(spark, configured, limit):
    configured({**FORCE_SHUFFLE_CONF, BROADCAST_LIMIT_SETTING: limit})
    df = spark.range(2_000).selectExpr(
        "id", "nullif(id % 300, 0) AS major", "nullif(id % 4, 1) AS minor"
    )
    excluded_df = df.where("id % 3 = 0")
    join_keys = ["major", "minor"]
    expected = collect_rows(df.join(excluded_df, join_keys, "left_anti"), *df.columns)
    assert collect_rows(bloom_anti_join(df, join_keys, excluded_df)) == expected
