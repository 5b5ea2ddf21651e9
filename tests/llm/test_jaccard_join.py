import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    get_physical_plan,
    generate_prose,
    read_corpus_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import sort_rows, collect_rows, collect_values
from vouchline.llm.jaccard import (
    JoinSettings,
    chosen_path,
    drop_near_duplicates,
    similarity_classes,
    verification,
)
from vouchline.llm.jaccard.chosen_path import close_groups
from vouchline.llm.queries import near_duplicate_classes
from vouchline.operators.dimensions import BROADCAST_LIMIT_SETTING


def reference_similarity_classes(
    texts, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple[int, int, int]]:
    """Return ``(doc_id, class_id, n_links)`` using the exact Jaccard similarity of all pairs that share a shingle."""
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))}
        for w in map(words_of, texts)
    ]
    inverted_index = defaultdict(list)
    classes, link_counts = list(range(len(shingle_sets))), Counter()
    for doc_id, shingles in enumerate(shingle_sets):
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if overlap >= threshold * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                link_counts.update([doc_id, other_id])
                low, high = sorted([classes[doc_id], classes[other_id]])
                classes = (
                    [low if label == high else label for label in classes]
                    if low != high
                    else classes
                )
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, label, link_counts[doc_id]) for doc_id, label in enumerate(classes)
    ]


def run_similarity_join(spark, texts, settings=JoinSettings()) -> list[tuple]:
    return collect_rows(
        similarity_classes(documents(spark, texts), settings),
        "doc_id",
        "class_id",
        "n_links",
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.fixture
def attendance(monkeypatch):
    """Return a function that reports how many texts the latest join sent to exact verification."""
    counts, original_func = [], verification._meetings

    def record_row_count(*args):
        candidates_df = original_func(*args)
        counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(verification, "_meetings", record_row_count)
    return lambda: counts[-1]


def test_inclusive_threshold_transitive_links_and_edge_cases(spark):
    long_text = generate_prose(0, 150_000)
    texts = [
        *(
            make_numbered_words(0, 104),
            make_numbered_words(0, 84),
            make_numbered_words(200, 304),
            make_numbered_words(200, 283),
        ),
        *(make_numbered_words(1000 + 8 * step, 1104 + 8 * step) for step in range(12)),
        *(
            long_text,
            edited(long_text, 500, 0),
            f"{long_text} {generate_prose(1, 60_000)}",
            "same\ttext ",
            "Same text",
            *EDGE_CASE_TEXTS,
        ),
    ]
    actual = run_similarity_join(spark, texts)
    assert actual == reference_similarity_classes(texts)
    assert actual[:5] == [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0), (4, 4, 1)]
    assert actual[15:19] == [(15, 4, 1), (16, 16, 1), (17, 16, 1), (18, 18, 0)]


def test_splitting_skewed_groups_and_shared_passages_preserves_links(spark, configured):
    configured(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    base = generate_prose(0, 200)
    passage = generate_prose(1, 60)
    texts = [edited(base, seed % 6, seed) for seed in range(400)] + [
        f"{passage} {generate_prose(n, 60)}" for n in range(2, 400)
    ]
    texts += [edited(text, 1, seed) for seed, text in enumerate(texts[-60:])] + [
        generate_prose(999, 80)
    ] * 300
    random.Random(0).shuffle(texts)
    settings = JoinSettings(recall=0.9999, bucket_limit=20, block_bytes=150_000)
    assert run_similarity_join(spark, texts, settings) == reference_similarity_classes(
        texts
    )


def test_blocks_smaller_than_one_text_preserve_core_and_non_core_links(spark):
    texts = [edited(generate_prose(0, 200), seed % 5, seed) for seed in range(120)]
    assert run_similarity_join(
        spark, texts, JoinSettings(block_bytes=2_000)
    ) == reference_similarity_classes(texts)


def test_replicates_to_each_earlier_block_once_without_collect_aggregates(spark):
    assignments_df = spark.range(40).selectExpr(
        *(
            "id AS node",
            "id AS block",
            "false AS in_core",
            "1L AS copies",
            "1L AS weight",
            "1D AS capacity",
        ),
        "named_struct('first', id - id % 2, 'last', id - id % 2 + 1) AS family",
    )
    replicated_df = verification._replicate_to_earlier_blocks(
        spark.range(40).selectExpr("explode(array(0, 1)) AS cluster", "id AS node"),
        assignments_df,
    )
    assert collect_rows(replicated_df, "node", "block") == [
        (node, block) for node in range(40) for block in range(node)
    ]
    assert "collect_" not in get_physical_plan(replicated_df)


def test_links_large_dense_cluster_without_pairwise_comparison(spark, attendance):
    size = 20_000
    texts = [f"{make_numbered_words(0, 104)} serial{i}" for i in range(size)] + [
        make_numbered_words(0, 90),
        make_numbered_words(0, 84),
    ]
    assert run_similarity_join(spark, texts) == [
        *((doc_id, 0, size) for doc_id in range(size)),
        (size, 0, size + 1),
        (size + 1, 0, 1),
    ]
    assert attendance() < 1.1 * size


def test_deduplicates_variants_of_one_text_without_pairwise_comparison(
    spark, attendance
):
    size, original = 10_000, generate_prose(0, 200)
    texts = [
        *(edited(original, 4, seed) for seed in range(size)),
        original,
        edited(original, 12, size),
    ]
    assert collect_values(drop_near_duplicates(documents(spark, texts)), "doc_id") == [
        0,
        size + 1,
    ]
    assert attendance() < 1.1 * size


def test_sparse_cluster_deduplication_matches_reference_with_and_without_original(
    spark,
):
    texts = [edited(generate_prose(0, 200), seed % 9, seed) for seed in range(200)]
    texts += [edited(generate_prose(1, 200), 2 + seed % 5, seed) for seed in range(200)]
    random.Random(0).shuffle(texts)
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts), JoinSettings(recall=0.9999)
    )
    assert collect_values(deduplicated_df, "doc_id") == sorted(
        {label for _, label, _ in reference_similarity_classes(texts)}
    )


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    pairs = [
        (
            make_numbered_words(start, start + 104),
            make_numbered_words(start, start + 84 - start // 200 % 2),
        )
        for start in range(0, 200_000, 200)
    ]
    texts = [text for pair in pairs for text in pair]
    linked_ids = {
        doc_id
        for doc_id, _, n_links in run_similarity_join(
            spark, texts, JoinSettings(recall=0.9)
        )
        if n_links
    }
    expected_ids = {
        doc_id for doc_id, _, n_links in reference_similarity_classes(texts) if n_links
    }
    assert linked_ids <= expected_ids
    assert len(linked_ids) >= 0.9 * len(expected_ids) == 900


def test_meets_target_recall_when_buckets_exceed_limit_at_max_depth(spark, monkeypatch):
    monkeypatch.setattr(JoinSettings, "depth", lambda self, n_texts: 12)
    monkeypatch.setattr(chosen_path, "DENSE_SHARE_OF_THRESHOLD", 2)
    # A duplicate with a trailing space has the same shingles, which keeps all of the pair's buckets above the limit.
    pairs = [
        (
            make_numbered_words(start, start + 104),
            make_numbered_words(start, start + 84),
        )
        for start in range(0, 300_000, 200)
    ]
    texts = [
        text
        for long_text, short_text in pairs
        for text in (long_text, short_text, f"{short_text} ")
    ]
    n_linked = sum(
        n_links > 0
        for _, _, n_links in run_similarity_join(
            spark, texts, JoinSettings(bucket_limit=2)
        )[::3]
    )
    three_standard_errors = 3 * (0.99 * 0.01 / len(pairs)) ** 0.5
    assert n_linked >= (0.99 - three_standard_errors) * len(pairs)


def test_supports_custom_shingle_width_and_threshold(spark):
    texts = [
        edited(generate_prose(seed % 10, 100), seed // 10 * 3, seed)
        for seed in range(80)
    ]
    settings = JoinSettings(width=3, threshold=0.5, recall=0.9999)
    assert run_similarity_join(spark, texts, settings) == reference_similarity_classes(
        texts, 3, Fraction(1, 2)
    )


def test_run_count_increases_with_recall_and_corpus_size():
    settings = JoinSettings()
    assert settings.runs(1) == 3
    assert (
        settings.runs(settings.depth(10**3))
        < settings.runs(settings.depth(10**10))
        < 30
    )
    assert JoinSettings(recall=0.9).runs(5) < settings.runs(5)
    assert JoinSettings(threshold=1).runs(5) == 1


def test_groups_sketches_transitively():
    sketches = [b"aaaa", b"dddd", b"xxxx", b"ccdd", b"aabb", b"ccbb", b"yyzz", b"yyyy"]
    assert close_groups(sketches, least_equal=2) == [[0, 1, 3, 4, 5], [6, 7]]


def test_keeps_one_row_per_class_with_null_or_duplicate_ids(spark):
    base = generate_prose(0, 200)
    other = generate_prose(1, 200)
    texts = [
        base,
        edited(base, 1, 0),
        base,
        other,
        other,
        "alone",
        "also alone",
        None,
        "",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None, 7, 9, 3, 3, 3, None, 21, 20]),
        "node",
        "tie",
        "place",
    )
    deduplicated_df = drop_near_duplicates(docs)
    expected = [(7, texts[1]), (3, other), (3, "alone"), (None, "also alone"), (20, "")]
    assert collect_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)
    assert deduplicated_df.columns == docs.columns


@pytest.mark.parametrize("operator", [similarity_classes, drop_near_duplicates])
def test_empty_table(spark, operator):
    assert collect_rows(operator(documents(spark, []))) == []


def test_report_matches_all_pairs_reference(spark, data_dir):
    texts = [row["text"] for row in read_corpus_rows(data_dir / "sf0.01")]
    assert collect_rows(
        near_duplicate_classes(spark, data_dir / "sf0.01")
    ) == reference_similarity_classes(texts)
