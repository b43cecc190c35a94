import random
import re
from collections import defaultdict
from hashlib import sha256
from math import ceil

import pytest

from coinwake import scratch
from coinwake.llm.decontamination import drop_contaminated, find_contamination
from coinwake.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    find_python_plan_nodes,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(texts, items, window=10):
    """Yield the word count, contaminated word positions and matching benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for words in map(words_of, texts):
        spans = [
            (start, start + length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ]
        matched_spans = [
            (start, end)
            for start, end in spans
            if tuple(words[start:end]) in item_ids_by_ngram
        ]
        item_ids = {
            item_id
            for start, end in matched_spans
            for item_id in item_ids_by_ngram[tuple(words[start:end])]
        } - {None}
        yield len(words), sorted(
            {position for span in matched_spans for position in range(*span)}
        ), sorted(item_ids)


def summarize_contamination(row):
    hits = [position for span in row.spans for position in range(*span)]
    assert row.n_hit == len(hits) and all(
        a.end < b.start for a, b in zip(row.spans, row.spans[1:])
    )
    return row.n_words, hits, row.item_ids


def test_contamination_matches_brute_force(spark, no_broadcasts):
    rng = random.Random(1)
    items = [
        (item_id, " ".join(generate_words(rng, rng.randrange(2, 30), 60)))
        for item_id in range(25)
    ]
    items += [
        (30, "ONE"),
        (31, "école İstanbul"),
        (32, "la " * 12),
        (33, "?!"),
        (34, None),
        (None, "one two"),
        items[0],
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(120):
        passage = (
            rng.choice(items[:25])[1]
            .upper()
            .split()[rng.randrange(4) :][: rng.randrange(8, 30)]
        )
        texts.append(
            rng.choice([" ", ", ", "_"]).join(
                generate_words(rng, rng.randrange(9), 60) + passage * rng.randrange(3)
            )
        )
    texts.append(" ".join(generate_words(rng, 30_000, 60)))

    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    result_df = find_contamination(
        docs_df, with_conflicting_columns(spark.createDataFrame(items, ITEM_SCHEMA))
    )
    assert [
        summarize_contamination(row) for row in result_df.orderBy("doc_id").collect()
    ] == list(brute_force_contamination(texts, items))


def test_partial_containment_of_whole_items_matches_brute_force(spark):
    rng = random.Random(2)
    items = [generate_words(rng, rng.randrange(12, 40)) for _ in range(8)]
    texts = []
    for _ in range(80):
        edited_item = [
            word if rng.random() > 0.07 else "other" for word in rng.choice(items)
        ]
        texts.append(
            generate_words(rng, rng.randrange(5))
            + edited_item
            + generate_words(rng, rng.randrange(5))
        )

    def meets_containment_threshold(words, item):
        n_shingles = len(item) - 2
        overlaps = (
            sum(
                words[start + offset : start + offset + 3] == item[offset : offset + 3]
                for offset in range(n_shingles)
            )
            for start in range(len(words) - len(item) + 1)
        )
        return max(overlaps, default=0) >= ceil(0.75 * n_shingles)

    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    result_df = find_contamination(
        create_documents_df(spark, list(map(" ".join, texts))),
        benchmark_df,
        None,
        0.75,
        3,
    )
    expected = [
        [
            item_id
            for item_id, item in enumerate(items)
            if meets_containment_threshold(words, item)
        ]
        for words in texts
    ]
    assert [row.item_ids for row in result_df.orderBy("doc_id").collect()] == expected
    assert 10 < sum(map(bool, expected)) < 75


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    texts = ["a secret answer", "clean", "a secret answer", "clean", "clean", None]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None, None, 1, 1, 1, 2])
    )
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(0, "Secret answer")], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(((row.doc_id, row.text) for row in clean_df.collect()), key=str) == [
        (1, "clean"),
        (1, "clean"),
        (2, None),
        (None, "clean"),
    ]


@pytest.mark.parametrize(("texts", "items"), [([], [(0, "a b")]), (["a b"], [])])
def test_empty_tables(spark, texts, items):
    result_df = find_contamination(
        create_documents_df(spark, texts), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert [summarize_contamination(row) for row in result_df.collect()] == [
        (2, [], [])
    ] * len(texts)


def test_query_matches_brute_force_without_python_udfs(
    spark, sample_dir, sample_rows, monkeypatch
):
    python_nodes, original_save = [], scratch.save
    monkeypatch.setattr(
        scratch,
        "save",
        lambda df, path: python_nodes.extend(find_python_plan_nodes(df))
        or original_save(df, path),
    )
    result_df = benchmark_contamination(spark, sample_dir)
    assert python_nodes + find_python_plan_nodes(result_df) == []

    docs = sample_rows("documents")
    reference_results = brute_force_contamination(
        [doc["text"] for doc in docs],
        [tuple(item.values()) for item in sample_rows("benchmark")],
    )
    expected = [
        (
            doc["doc_id"],
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(hits),
        )
        for doc, (n_words, hits, item_ids) in zip(docs, reference_results)
    ]
    assert sorted(result_df.collect()) == sorted(expected) and any(
        row[-1] for row in expected
    )
