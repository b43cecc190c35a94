import random
from hashlib import sha256

import pytest

from coinwake.llm import substring_dedup
from coinwake.llm.queries import repeated_passages
from coinwake.llm.substring_dedup import (
    remove_repeated_passages,
    strip_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    join_with_random_whitespace,
    with_conflicting_columns,
)


def brute_force_duplicate_positions(texts, window):
    """Yield each text's words and the positions covered by n-grams seen in earlier texts. Expects texts in ID order."""
    seen = set()
    for text in texts:
        words = (text or "").encode().split()
        ngrams = [
            b" ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        yield words, {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)


def remove_words_at(words, positions):
    return [word for position, word in enumerate(words) if position not in positions]


@pytest.mark.parametrize(
    ("window", "bucket_rows", "rows_per_sort"),
    [(50, 1024, 4096), (12, 4, 16), (1, 8, 50)],
)
def test_deduplication_matches_brute_force_regardless_of_bucket_size(
    spark, monkeypatch, no_broadcasts, window, bucket_rows, rows_per_sort
):
    monkeypatch.setattr(substring_dedup, "_ROWS_PER_SORT", rows_per_sort)
    rng = random.Random(window)
    passages = [generate_words(rng, length) for length in (11, 12, 49, 50, 51, 130)] + [
        generate_words(rng, 300, 3)
    ]
    texts = EDGE_CASE_TEXTS * 2 + [
        join_with_random_whitespace(rng, generate_words(rng, 60) * 3),
        join_with_random_whitespace(rng, generate_words(rng, 8_000)),
    ]
    for _ in range(120):
        parts = [
            rng.choice(passages),
            generate_words(rng, rng.randrange(40)),
            apply_random_edits(rng, passages[5], rng.randrange(2)),
        ]
        texts.append(
            join_with_random_whitespace(
                rng, sum(rng.sample(parts, rng.randrange(1, 4)), [])
            )
        )
    ids = rng.sample(range(-500, 500), len(texts))
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, ids))

    rows = (
        remove_repeated_passages(docs_df, window, bucket_rows)
        .orderBy("doc_id")
        .collect()
    )
    texts = [text for _, text in sorted(zip(ids, texts))]
    assert len(rows) == len(texts) and rows[0].cut == "cut"
    for row, text, (words, duplicate_positions) in zip(
        rows, texts, brute_force_duplicate_positions(texts, window)
    ):
        assert (row.n_words, row.n_removed) == (len(words), len(duplicate_positions))
        assert [
            position for span in row.removed for position in range(*span)
        ] == sorted(duplicate_positions)
        assert (
            row.text.encode().split() == remove_words_at(words, duplicate_positions)
            if duplicate_positions
            else row.text == text
        )


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    texts = ["a b c", "title\n\nx a  b\nc y\n", "a b c", "a b c", "a b c", " ", None]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [1, 2, 3, None, 1, 4, 5])
    )
    deduplicated_df = strip_repeated_passages(docs_df, window=3)
    assert deduplicated_df.columns == docs_df.columns
    assert deduplicated_df.orderBy("doc_id").select("doc_id", "text").collect() == [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "title\n\nx y\n"),
        (4, " "),
        (5, None),
    ]


def test_removes_same_positions_from_rows_with_duplicate_ids(spark):
    docs_df = create_documents_df(spark, ["a b c", "x a b c", "p q", "r"], [1, 2, 2, 2])
    assert sorted(
        row.text for row in remove_repeated_passages(docs_df, window=3).collect()
    ) == ["a b c", "p ", "r", "x "]


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_removes_nothing_from_empty_input_or_short_texts(spark, texts):
    assert [
        row.n_removed
        for row in remove_repeated_passages(create_documents_df(spark, texts)).collect()
    ] == [0] * len(texts)


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    docs = sorted(sample_rows("documents"), key=lambda doc: doc["doc_id"])
    expected = [
        (
            doc["doc_id"],
            len(words),
            len(duplicate_positions),
            sha256(b" ".join(remove_words_at(words, duplicate_positions))).hexdigest(),
        )
        for doc, (words, duplicate_positions) in zip(
            docs, brute_force_duplicate_positions([doc["text"] for doc in docs], 50)
        )
    ]
    assert sorted(repeated_passages(spark, sample_dir).collect()) == expected and any(
        row[2] for row in expected
    )
