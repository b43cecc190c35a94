import random
from collections import Counter
from math import prod
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from coinwake.llm.language_id import (
    fit_language_id_model,
    identify_language,
    filter_by_language,
    read_pieces,
)
from coinwake.llm.lattice import build_lattice, build_piece_trie
from coinwake.llm.queries import PIECE_FILE, document_languages, resolve_tokenizer_path
from tests.llm.corpus import create_documents_df, with_conflicting_columns

LABELLED_TEXT_SCHEMA = "text string, lang string"
# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "en"],
    "bb": ["sch", "ung", "en", "ta", "ö"],
    "cc": ["中", "文", "字", "語"],
}


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(resolve_tokenizer_path(PIECE_FILE))


def generate_sentence(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 5)))
        for _ in range(n_words)
    )


def iter_segmentations(text, pieces):
    if not text:
        yield []
    for piece_id, piece in enumerate(pieces):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in iter_segmentations(text[len(piece) :], pieces)
            )


def test_lattice_marginalizes_over_all_segmentations():
    pieces = [
        b" ",
        b"a",
        b"b",
        b"\xc3",
        b"\xa9",
        "é".encode(),
        b" a",
        b"ab",
        b"aba",
        b"bb",
        b" abab",
        b"a a",
    ]
    words = ["a", "abab", "bbabaéab", "aaaa", "ababababab"]
    piece_probs = np.random.default_rng(11).random((len(pieces), 2))
    lattice = build_lattice(pa.array(words), *build_piece_trie(pieces))

    likelihoods = np.zeros((len(words), 2))
    expected_counts = np.zeros(len(pieces))
    for likelihood, word in zip(likelihoods, words):
        segmentations = [
            (piece_ids, prod(piece_probs[piece_ids]))
            for piece_ids in iter_segmentations(f" {word}".encode(), pieces)
        ]
        likelihood += sum(prob for _, prob in segmentations)
        for piece_ids, prob in segmentations:
            np.add.at(expected_counts, piece_ids, prob[0] / likelihood[0])
    assert lattice.log_totals(np.log(piece_probs)) == pytest.approx(np.log(likelihoods))
    edge_posteriors = lattice.edge_shares(np.log(piece_probs[lattice.pieces, 0]))
    assert np.bincount(lattice.pieces, edge_posteriors, len(pieces)) == pytest.approx(
        expected_counts
    )


def test_identifies_language_from_full_text_and_handles_edge_cases(spark, pieces):
    rng = random.Random(12)
    rows = [
        (generate_sentence(rng, language, 20), language)
        for language in ["aa"] * 200 + ["bb", "cc"] * 20
    ]
    training_df = spark.createDataFrame(
        [*rows, (None, "aa"), ("kalo", None), ("", "bb"), rows[0]], LABELLED_TEXT_SCHEMA
    )
    model = fit_language_id_model(
        with_conflicting_columns(training_df), pieces, documents_per_language=50
    )
    assert model.languages == ["aa", "bb", "cc"] and np.exp(
        model.log_probabilities
    ).sum(axis=0) == pytest.approx(1)

    expected = {
        generate_sentence(rng, language, 6): language
        for language in SYLLABLES
        for _ in range(30)
    }
    expected |= {
        None: "und",
        "": "und",
        "12 -- \u0301 😀": "und",
        "SCHUNGÖ, 7!": "bb",
        "中文" * 20_000: "cc",
    }
    expected[
        generate_sentence(rng, "aa", 5_000) + " " + generate_sentence(rng, "bb", 40_000)
    ] = "bb"
    docs_df = with_conflicting_columns(
        create_documents_df(spark, list(expected), [None] * len(expected))
    )
    predictions = identify_language(docs_df, model).collect()
    assert {row.text: row.lang_pred for row in predictions} == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )

    filtered_df = filter_by_language(docs_df, model, languages=["bb"])
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == Counter(expected.values())["bb"]
    )


def test_tied_prediction_uses_first_language_and_is_filtered_out(spark, pieces):
    model = fit_language_id_model(
        spark.createDataFrame([("same", "y"), ("same", "x")], LABELLED_TEXT_SCHEMA),
        pieces,
        iterations=1,
    )
    docs_df = create_documents_df(spark, ["same"])
    assert identify_language(docs_df, model).select("lang_pred", "score").collect() == [
        ("x", 0.5)
    ]
    assert filter_by_language(docs_df, model).isEmpty()


@pytest.mark.parametrize("rows", [[], [("words", None)], [("123", "xx")]])
def test_predicts_undetermined_without_usable_training_data(spark, pieces, rows):
    docs_df = spark.createDataFrame(rows, LABELLED_TEXT_SCHEMA)
    predictions_df = identify_language(
        docs_df, fit_language_id_model(docs_df, pieces, iterations=1)
    )
    assert predictions_df.select("lang_pred", "score").collect() == [
        ("und", 0.0)
    ] * len(rows)


def test_query_is_accurate_on_held_out_documents(spark, sample_dir, sample_rows):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_rows("documents")}
    rows = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )
