"""Tests comparing the skew-resistant operators with naive reference implementations."""

from datetime import timedelta
from itertools import accumulate, groupby, pairwise, product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import AS_OF, MINUTE, sort_rows, collect_rows
from vouchline.operators.dimensions import hot_keys, salted_join
from vouchline.operators.relational import lookup_join, union_all
from vouchline.operators.sequences import (
    running_maxima,
    running_sums,
    aggregate_sessions,
    time_block,
    with_gaps,
)
from vouchline.operators.spelling import join_on_single_edit
from vouchline.sources.literals import create_local_df
from vouchline.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, schema

EVENT_SCHEMA = schema(key=STRING, at=TIMESTAMP_NTZ, event_no=LONG, amount=LONG)
timestamp_strategy = st.builds(
    lambda steps, jitter: AS_OF + steps * 5 * MINUTE + timedelta(microseconds=jitter),
    st.integers(0, 12),
    st.integers(-1, 1),
)
events_strategy = st.lists(
    st.tuples(st.sampled_from("aab"), timestamp_strategy, st.integers(-5, 5)),
    min_size=8,
    max_size=40,
).map(
    lambda rows: sorted(
        (key, time, event_no, amount)
        for event_no, (key, time, amount) in enumerate(rows)
    )
)
fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@fast_settings
@given(events_strategy)
def test_running_sums_and_maxima(spark, rows):
    expected = []
    for group in group_by_key(rows):
        amounts = [row[3] for row in group]
        expected += zip(
            (row[2] for row in group),
            accumulate(amounts),
            accumulate(amounts, max),
            strict=True,
        )
    window_args = ("key", ["at", "event_no"], time_block("at"))
    result = running_maxima(
        running_sums(
            create_local_df(spark, rows, EVENT_SCHEMA), *window_args, total="amount"
        ),
        *window_args,
        top="amount",
    )
    assert collect_rows(result, "event_no", "total", "top") == sorted(expected)


@fast_settings
@given(events_strategy)
def test_gaps_are_computed_across_block_boundaries(spark, rows):
    expected = []
    for group in group_by_key(rows):
        gaps = [
            (later[1] - earlier[1]) // timedelta(seconds=1)
            for earlier, later in pairwise(group)
        ]
        expected += zip(
            (row[2] for row in group), [None, *gaps], [*gaps, None], strict=True
        )
    result = with_gaps(
        create_local_df(spark, rows, EVENT_SCHEMA),
        "key",
        "at",
        "event_no",
        time_block("at"),
    )
    assert collect_rows(result, "event_no", "gap_before", "gap_after") == sort_rows(
        expected
    )


@fast_settings
@given(events_strategy)
def test_sessions_split_only_when_gap_exceeds_threshold(spark, rows):
    sessions = []
    for key, time, _, amount in rows:
        if sessions and sessions[-1][0] == key and time - sessions[-1][2] <= 5 * MINUTE:
            sessions[-1] = (key, sessions[-1][1], time, sessions[-1][3] + amount)
        else:
            sessions.append((key, time, time, amount))
    result = aggregate_sessions(
        create_local_df(spark, rows, EVENT_SCHEMA),
        "key",
        "at",
        5 * MINUTE,
        total=F.col("amount"),
    )
    assert collect_rows(result) == sessions


def test_lookup_join_matches_plain_join(spark):
    df = create_local_df(
        spark,
        [("a", 1), ("a", 1), ("b", 2), ("", 3), (None, 4)],
        schema(key=STRING, left=LONG),
    )
    lookup_df = create_local_df(
        spark, [("a", 5), ("c", 6), (None, 7)], schema(key=STRING, right=LONG)
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert collect_rows(lookup_join(df, lookup_df, "key", how)) == collect_rows(
            df.join(lookup_df, "key", how)
        )


def test_union_keeps_duplicates_and_matches_columns_by_name(spark):
    df = create_local_df(spark, [("a", 1)], schema(key=STRING, amount=LONG))
    result = union_all(df, df.select("amount", "key"), df.drop("amount"))
    assert collect_rows(result) == [("a", 1), ("a", 1), ("a", None)]


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    fact_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN id ELSE 7 END AS key"
    )
    dimension_df = spark.range(20_000).selectExpr("id AS key", "id * 2 AS doubled")
    joined_df = salted_join(fact_df, dimension_df, "key", F.xxhash64("id"))
    assert hot_keys(fact_df, "key") == [7]
    assert collect_rows(joined_df) == collect_rows(fact_df.join(dimension_df, "key"))
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_single_edit_join_matches_brute_force(spark):
    def differ_by_one_edit(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        short, long = sorted((a, b), key=len)
        return any(
            long[:index] + long[index + 1 :] == short for index in range(len(long))
        )

    words = [
        "".join(letters)
        for size in range(6)
        for letters in product("aé😀", repeat=size)
    ]
    typed = words[::2] + ["a" * 3000]
    known = words[::3] + ["a" * 2999]
    left_df = create_local_df(
        spark, [(word,) for word in [*typed, None]], schema(typed=STRING)
    )
    right_df = create_local_df(
        spark, [(word,) for word in [*known, None]], schema(known=STRING)
    )
    expected = sorted(
        pair for pair in product(typed, known) if differ_by_one_edit(*pair)
    )
    assert (
        collect_rows(join_on_single_edit(left_df, "typed", right_df, "known"))
        == expected
    )
