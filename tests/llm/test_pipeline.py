from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_values
from vouchline.sources.scratch import materialize

BANNER = "Subscribe to our made-up newsletter today"


def run_all_stages(spark, docs) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, ""))
    return results


def test_each_stage_consumes_previous_stage_output(spark):
    clean_texts = [generate_prose(seed, 120) for seed in range(60)]
    texts = [
        f"{BANNER}\n{text}" if doc_id % 2 else text
        for doc_id, text in enumerate(clean_texts)
    ]
    texts += [
        "too short",
        "buy now " * 100,
        None,
        clean_texts[1],
        edited(clean_texts[2], 1, 0),
    ]
    docs = documents(
        spark, texts, [f"source {doc_id % 3}" for doc_id in range(len(texts))]
    )
    results = run_all_stages(spark, docs)

    assert collect_values(results["quality_rules"], "doc_id") == [*range(60), 63, 64]
    expected = [(doc_id, text, len(text)) for doc_id, text in enumerate(clean_texts)]
    assert (
        collect_rows(results["line_dedup"], "doc_id", "text", "n_chars")[:60]
        == expected
    )
    assert (
        collect_rows(results["near_duplicates"], "doc_id", "text", "n_chars")
        == expected
    )
    assert Counter(collect_values(results["source_mix"], "source")) == {
        "source 0": 40,
        "source 1": 34,
        "source 2": 16,
    }
    assert collect_rows(results["byte_bpe"], "doc_id", "round_trips") == [
        (doc_id, True) for doc_id in collect_values(results["source_mix"], "doc_id")
    ]
    assert all(result.dtypes == docs.dtypes for result in list(results.values())[:-1])


def test_mix_preserves_source_proportions_in_every_sliding_window(spark):
    docs = documents(
        spark, ["word " * 10] * 900, [f"source {doc_id % 3}" for doc_id in range(900)]
    )
    sources = (
        corpus_pipeline.mix_sources(spark, docs, "").toArrow()["source"].to_pylist()
    )
    assert len(sources) == 1_350
    for start in range(len(sources) - 45):
        window_counts = Counter(sources[start : start + 45])
        assert all(
            abs(window_counts[source] - count / 30) < 2
            for source, count in Counter(sources).items()
        )


def test_heavily_duplicated_text_is_deduplicated_to_one_intact_copy(spark):
    distinct_texts = [
        f"{generate_prose(seed, 60)}\n{generate_prose(seed + 100, 60)}"
        for seed in range(40)
    ]
    docs = documents(
        spark,
        [f"{BANNER}\n{text}" for text in distinct_texts + distinct_texts[:1] * 20],
    )
    cleaned_df = materialize(corpus_pipeline.remove_boilerplate(spark, docs, ""))
    deduplicated_df = corpus_pipeline.remove_near_duplicates(spark, cleaned_df, "")
    assert collect_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(distinct_texts)
    )


def test_removes_lines_repeated_in_one_percent_of_large_source(spark):
    clean_texts = [generate_prose(seed, 60) for seed in range(1_000)]
    clean_texts[:4] = [f"{text}\nA saying that few quote" for text in clean_texts[:4]]
    docs = documents(
        spark,
        [
            f"{BANNER}, offer {doc_id % 100}\n{text}"
            for doc_id, text in enumerate(clean_texts)
        ],
    )
    assert collect_rows(
        corpus_pipeline.remove_boilerplate(spark, docs, ""), "doc_id", "text"
    ) == list(enumerate(clean_texts))


@pytest.mark.parametrize(
    "sizes",
    [[300, 20, 4, 3, *[1] * 100], [5] * 10],
    ids=["among others", "copies alone"],
)
def test_removes_banner_but_preserves_body_of_near_duplicates(spark, sizes):
    # The texts and their edits are synthetic.
    originals = [
        "\n".join(generate_prose(10 * group + line, 40) for line in range(6))
        for group in range(len(sizes))
    ]
    clean_texts = [
        edited(text, 1, seed)
        for text, size in zip(originals, sizes, strict=True)
        for seed in range(size)
    ]
    docs = documents(spark, [f"{BANNER}\n{text}" for text in clean_texts])
    assert collect_rows(
        corpus_pipeline.remove_boilerplate(spark, docs, ""), "doc_id", "text"
    ) == list(enumerate(clean_texts))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_every_stage_handles_edge_case_rows_and_extra_columns(spark, stage):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 50_000),
        generate_prose(1, 80),
        generate_prose(1, 80),
        generate_prose(2, 80),
    ]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 70, 70, None]
    docs = documents(spark, texts, [None, "a", "b"] * 5, ids)
    docs = with_conflicting_columns(
        docs,
        "kept",
        "size",
        "position",
        "node",
        "n_dropped_lines",
        "token_ids",
        "decoded",
    )
    result = stage(spark, docs, "")
    if stage is corpus_pipeline.tokenize:
        assert collect_values(result, "round_trips") == [True] * len(texts)
    else:
        assert result.dtypes == docs.dtypes
        assert {row[5:] for row in collect_rows(result)} == {("mine",) * 10}


def test_invalid_utf8_does_not_crash_python_workers(spark):
    docs = documents(spark, [""]).withColumn(
        "text",
        F.concat(F.lit(generate_prose(0, 80)), F.unhex(F.lit("FF")).cast("string")),
    )
    assert corpus_pipeline.filter_quality(spark, docs, "").count() == 1
    assert collect_values(corpus_pipeline.tokenize(spark, docs, ""), "round_trips") == [
        False
    ]


def test_every_stage_handles_empty_input(spark):
    assert all(
        result.isEmpty()
        for result in run_all_stages(spark, documents(spark, [])).values()
    )


def test_pipeline_tokenizes_sample_corpus(spark, data_dir):
    rows = collect_rows(
        corpus_pipeline.run(spark, str(data_dir / "sf0.001")),
        "doc_id",
        "n_tokens",
        "round_trips",
    )
    assert set(Counter(doc_id for doc_id, _, _ in rows).values()) == {1, 2}
    assert all(n_tokens > 0 and round_trips for _, n_tokens, round_trips in rows)
