import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_worker,
    read_corpus_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import sort_rows, collect_rows, collect_values
from vouchline.llm.mixing import assign_cyclic_weights, plan_mix
from vouchline.llm.queries import source_mix
from vouchline.operators.dimensions import BROADCAST_LIMIT_SETTING
from vouchline.sources.literals import create_local_df
from vouchline.sources.schemas import DOUBLE, STRING, schema

WEIGHTS = {"hot": 1.0, "books": 3.0, "rare": 5.0, None: 0.5}


def make_weights_df(spark, weights: dict):
    return create_local_df(spark, weights.items(), schema(source=STRING, weight=DOUBLE))


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (budget - sum(capped.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(list(WEIGHTS), [10, 6, 1, 3], k=3_000)
    return documents(spark, ["word " * rng.randint(1, 30) for _ in sources], sources)


@pytest.fixture(scope="module")
def mix(spark, docs):
    return plan_mix(
        docs, make_weights_df(spark, WEIGHTS), budget_share=0.9, max_epochs=2
    )


def test_schedule_matches_reference_queue(docs, mix):
    hash_cols = [
        F.xxhash64(F.lit(0), F.lit(epoch).cast("long"), "doc_id") for epoch in (1, 2)
    ]
    hashed_rows = collect_rows(docs, "doc_id", "source", "text", *hash_cols)
    rows = [
        (doc_id, source, len(words_of(text)), hashes)
        for doc_id, source, text, *hashes in hashed_rows
    ]
    sizes = {
        source: sum(size for _, doc_source, size, _ in rows if doc_source == source)
        for source in WEIGHTS
    }
    budget = 0.9 * sum(sizes.values())
    targets = dict(collect_rows(mix.sizes.select("source", "target").distinct()))
    assert targets == pytest.approx(reference_targets(sizes, WEIGHTS, budget, 2))
    assert targets["rare"] == 2 * sizes["rare"]

    timeline = []
    for source, target in targets.items():
        queue = sorted(
            (e, hashes[e - 1], doc_id, size)
            for doc_id, doc_source, size, hashes in rows
            if doc_source == source
            for e in (1, 2)
        )
        for (epoch, _, doc_id, size), cumulative_size in zip(
            queue, accumulate(entry[3] for entry in queue), strict=True
        ):
            timeline.append(
                (cumulative_size * budget / target, source, doc_id, epoch, size)
            )
    timeline = sort_rows(timeline)
    end_offsets = accumulate(entry[4] for entry in timeline)
    expected = [
        (end - entry[4], *entry[2:4])
        for entry, end in zip(timeline, end_offsets, strict=True)
        if end <= budget
    ]
    assert collect_rows(mix.schedule, "position", "doc_id", "epoch") == expected


def test_every_schedule_prefix_tracks_target_proportions(mix):
    targets = dict(collect_rows(mix.sizes.select("source", "target").distinct()))
    scheduled_sizes = Counter()
    for position, source, size in collect_rows(
        mix.schedule, "position", "source", "size"
    ):
        scheduled_sizes[source] += size
        assert (
            abs(
                scheduled_sizes[source]
                - (position + size) * targets[source] / sum(targets.values())
            )
            <= 60
        )


def test_plan_depends_on_seed_but_not_on_partitioning(spark, configured, docs, mix):
    configured(
        {
            BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    same_seed_mix, other_seed_mix = (
        plan_mix(
            docs.repartition(7), make_weights_df(spark, WEIGHTS), 0.9, 2, seed=seed
        )
        for seed in (0, 1)
    )
    assert (
        collect_rows(same_seed_mix.schedule)
        == collect_rows(mix.schedule)
        != collect_rows(other_seed_mix.schedule)
    )


def test_take_repeats_documents_as_scheduled(docs, mix):
    input_df = with_conflicting_columns(
        docs, "document", "position", "planned_position", "size", "epoch"
    )
    mixed_df = mix.take(input_df)
    assert Counter(collect_values(mixed_df, "doc_id")) == Counter(
        dict(collect_rows(mix.usage(), "doc_id", "epochs"))
    )
    assert collect_rows(mixed_df, "position", "doc_id") == collect_rows(
        mix.schedule, "position", "doc_id"
    )
    assert mixed_df.columns == input_df.columns
    assert not uses_python_worker(mixed_df)


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000, "twin", "twin", "no id", "unweighted"]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 50, 50, None, 60]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * (len(texts) - 1) + ["other"], ids),
        "size",
        "target",
    )
    usage = plan_mix(
        docs,
        make_weights_df(spark, {None: 1.0, "absent": 9.0, "other": None}),
        5.0,
        max_epochs=3,
    ).usage()
    sizes = [len(words_of(text)) for text in texts]
    expected = [
        (doc_id, size, 3 * size * (doc_id != 60))
        for doc_id, size in zip(ids, sizes, strict=True)
    ]
    assert collect_rows(usage, "doc_id", "size", "taken") == sort_rows(expected)


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_empty_or_blank_input_produces_empty_mix(spark, texts):
    docs = documents(spark, texts)
    mix = plan_mix(docs, assign_cyclic_weights(docs, [1]))
    assert collect_rows(mix.usage(), "target", "taken") == [(0.0, 0)] * len(texts)
    assert collect_rows(mix.take(docs)) == []


def test_weights_cycle_through_sources_in_code_point_order(spark):
    docs = documents(spark, [""] * 6, [None, "a", "Z", "\uff5e", "🙂", "a"])
    assert dict(collect_rows(assign_cyclic_weights(docs, [5, 2, 1]))) == {
        "Z": 5,
        "a": 2,
        "\uff5e": 1,
        "🙂": 5,
        None: 2,
    }


def test_report_source_totals_are_within_one_document_of_target(spark, data_dir):
    sizes = defaultdict(list)
    for row in read_corpus_rows(data_dir / "sf0.01"):
        sizes[row["source"]].append(len(words_of(row["text"])))
    totals = {source: sum(values) for source, values in sizes.items()}
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = reference_targets(totals, weights, 1.5 * sum(totals.values()), 2)

    report = source_mix(spark, data_dir / "sf0.01")
    assert report.where("taken NOT IN (0, size, 2 * size)").count() == 0
    for source, source_size, target, taken in collect_rows(
        report.groupBy("source", "source_size", "target").sum("taken")
    ):
        assert (source_size, target) == (totals[source], pytest.approx(targets[source]))
        assert abs(taken - target) <= max(sizes[source])
