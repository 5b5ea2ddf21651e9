import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    generate_prose,
    uses_python_worker,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows
from vouchline.llm.boilerplate import LARGE_SITE_RATIO, drop_boilerplate
from vouchline.llm.queries import pages_without_boilerplate
from vouchline.llm.tables import read_corpus
from vouchline.llm.web import extract_visible_text
from vouchline.operators.dimensions import BROADCAST_LIMIT_SETTING


def reference_drop_boilerplate(texts, sites, ratio=0.05, min_pages=3) -> list[tuple]:
    page_counts = Counter(sites)
    line_counts = Counter()
    for text, site in zip(texts, sites, strict=True):
        line_counts.update(
            {(site, line.strip(" \t\r")) for line in (text or "").split("\n")}
            - {(site, "")}
        )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count >= min_pages and count / page_counts[key[0]] > ratio
    }
    cleaned_rows = []
    for doc_id, (text, site) in enumerate(zip(texts, sites, strict=True)):
        content_lines = [
            line
            for line in (text or "").split("\n")
            if (site, line.strip(" \t\r")) not in boilerplate
        ]
        cleaned_rows.append(
            (
                doc_id,
                text and "\n".join(content_lines),
                (text or "").count("\n") + 1 - len(content_lines),
            )
        )
    return cleaned_rows


def test_line_frequency_threshold_applies_per_site(spark):
    small_site = [f"Menu\nstory {i}\n\n Menu\r" for i in range(3)] + ["other"]
    large_site = [
        f"Menu\nitem {i}" if i < 5 else "again\nagain"[: 11 * (i == 5)]
        for i in range(10)
    ]
    docs = documents(
        spark,
        [*small_site, *large_site, "Menu", "Menu"],
        ["small"] * 4 + ["large"] * 10 + ["tiny"] * 2,
    )
    texts = collect_sorted_by_id(drop_boilerplate(docs, "source", ratio=0.5), "text")
    assert texts == [
        "story 0\n",
        "story 1\n",
        "story 2\n",
        "other",
        *large_site,
        "Menu",
        "Menu",
    ]


def test_duplicates_optionally_count_once_in_line_and_site_totals(spark):
    texts = [
        "Menu\nfirst",
        "Menu\nsecond",
        None,
        *["Menu\ncopied"] * 20,
        "Menu\n\n copied",
    ]
    docs = documents(spark, texts)
    assert collect_sorted_by_id(
        drop_boilerplate(docs, "source", ratio=0.5), "text"
    ) == ["first", "second", None, *[""] * 21]
    cleaned_df = drop_boilerplate(docs, "source", ratio=0.5, count_copies=False)
    assert collect_sorted_by_id(cleaned_df, "text") == [
        "first",
        "second",
        None,
        *["copied"] * 20,
        "\n copied",
    ]


@pytest.mark.parametrize(("own_words", "count_copies"), [(2, True), (30, False)])
def test_removes_template_that_dominates_every_page(spark, own_words, count_copies):
    menu = "".join(f"Menu entry {i}\n" for i in range(30))
    bodies = [generate_prose(seed, own_words) for seed in range(200)]
    docs = documents(spark, [menu + body for body in bodies])
    cleaned_df = drop_boilerplate(
        docs, "source", LARGE_SITE_RATIO, count_copies=count_copies
    )
    assert collect_rows(cleaned_df, "doc_id", "text", "n_dropped_lines") == [
        (i, bodies[i], 30) for i in range(200)
    ]


@pytest.mark.parametrize("count_copies", [True, False])
def test_texts_sharing_only_a_prefix_are_not_duplicates(spark, count_copies):
    bodies = [
        f"Thank you for reading this {generate_prose(seed, 75)}" for seed in range(200)
    ]
    docs = documents(spark, [f"We use cookies\n{body}" for body in bodies])
    assert (
        collect_sorted_by_id(
            drop_boilerplate(
                docs, "source", LARGE_SITE_RATIO, count_copies=count_copies
            ),
            "text",
        )
        == bodies
    )


def test_pages_count_as_duplicates_at_80_percent_similarity(spark):
    # With one unique word per page, 12 shared words give a shingle Jaccard similarity of 8/10, and 11 give 7/9.
    shared_lines = {
        n_words: " ".join(f"word{i}" for i in range(n_words)) for n_words in (12, 11)
    }
    texts = [f"{line}\nown{i}" for line in shared_lines.values() for i in range(4)]
    cleaned_df = drop_boilerplate(
        documents(spark, texts, ["a"] * 4 + ["b"] * 4), "source", count_copies=False
    )
    assert collect_sorted_by_id(cleaned_df, "text") == [
        *texts[:4],
        *(f"own{i}" for i in range(4)),
    ]


@pytest.mark.parametrize("limit", ["0", "100000000"], ids=["salted", "broadcast"])
def test_matches_reference_with_skewed_site_and_edge_cases(spark, configured, limit):
    configured({BROADCAST_LIMIT_SETTING: limit})
    rng = random.Random(0)
    texts = [
        "\n".join(f"line {int(rng.paretovariate(0.4))}" for _ in range(6))
        for _ in range(3_000)
    ]
    sites = [
        rng.choice(["hot", "hot", None, "", f"site {rng.randrange(200)}"])
        for _ in texts
    ]
    texts += EDGE_CASE_TEXTS * 3 + ["\n".join(map(str, range(50_000)))] * 3
    sites += ["odd"] * (len(texts) - len(sites))
    docs = with_conflicting_columns(
        documents(spark, texts, sites),
        "site",
        "site_key",
        "boilerplate",
        "kept_lines",
        "salt",
    )
    cleaned_df = drop_boilerplate(docs, "source")
    assert ("salt_" in get_physical_plan(cleaned_df)) == (limit == "0")
    assert collect_rows(
        cleaned_df, "doc_id", "text", "n_dropped_lines"
    ) == reference_drop_boilerplate(texts, sites)
    assert cleaned_df.columns == [*docs.columns, "n_dropped_lines"]
    assert not uses_python_worker(cleaned_df)


def test_empty_table(spark):
    assert collect_rows(drop_boilerplate(documents(spark, []), "source")) == []


def test_extracts_visible_text_from_html(spark):
    cases = {
        '<title>T</title><script>a = "</p>";</script><P class="x">one <b>bold</b><br/>two</P>': "T\none bold\ntwo",
        "<p>1 < 2 &amp;lt; 3 &gt; 0</p><!-- <p>hidden --><pre>x</pre><picture>y": "1 < 2 &lt; 3 > 0\nx\ny",
        "text<style>never closed": "text",
        "<a " * 100_000: "<a " * 100_000,
        "": "",
        None: None,
    }
    assert collect_sorted_by_id(
        documents(spark, list(cases)).withColumn("text", extract_visible_text("text")),
        "text",
    ) == list(cases.values())


def test_report_removes_boilerplate_per_host(spark, data_dir):
    sf_dir = data_dir / "sf0.1"
    visible_texts = collect_sorted_by_id(
        read_corpus(spark, sf_dir, "pages").withColumn(
            "text", extract_visible_text("html")
        ),
        "text",
        "page_id",
    )
    hosts = [row["url"].split("/")[2] for row in read_corpus_rows(sf_dir, "pages")]
    expected = reference_drop_boilerplate(visible_texts, hosts, ratio=0.005)
    assert (
        collect_rows(
            pages_without_boilerplate(spark, sf_dir),
            "page_id",
            "text",
            "n_dropped_lines",
        )
        == expected
    )
    assert sum(n_dropped > 0 for _, _, n_dropped in expected) > len(expected) / 2
