import random
from itertools import product

import numpy as np
import pytest

from coinwake.llm.ordinal import fit_ordinal
from coinwake.llm.queries import toxicity_severity
from coinwake.llm.toxicity import fit_severity_model, predict_severity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, grade int"
# Placeholder insults for testing, keyed by severity grade.
INSULTS = {1: ["dullard", "oaf"], 2: ["wretch", "knave"], 3: ["fiend", "vermin"]}


def generate_non_toxic_words(rng, length):
    return [
        word.translate(str.maketrans("0123456789", "abcdefghij"))
        for word in generate_words(rng, length)
    ]


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(4)
    weights = np.array([2.0, -1.0, 0.0, 0.7])
    thresholds = np.array([-0.5, 0.8, 2.5])
    features = rng.random((40_000, 4)) < 0.3
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_ordinal(
        [np.flatnonzero(column) for column in features.T], levels, l1=0.1, l2=0.01
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        np.concatenate((weights, thresholds)), abs=0.08
    )


def test_predicts_held_out_grades_and_handles_edge_cases(spark):
    rng = random.Random(5)
    grades = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(1200)]
    insults = [
        [f"({rng.choice(INSULTS[grade]).title()}!)"] * 2 if grade else []
        for grade in grades
    ]
    texts = [
        " ".join(generate_non_toxic_words(rng, rng.randrange(5, 90)) + words)
        for words in insults
    ]
    long_text = " ".join(generate_non_toxic_words(rng, 50_000))
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*texts, f"{long_text} vermin", long_text, *EDGE_CASE_TEXTS]
        )
    )
    labels = [*enumerate(grades[:800]), (0, 0), (1, None), (None, 3), (10**9, 2)]
    model = fit_severity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))

    rows = predict_severity(docs_df, model).orderBy("doc_id").collect()
    assert np.all(np.diff(model.thresholds) > 0) and len(model.thresholds) == 3
    assert (
        np.mean([row.grade == grade for row, grade in zip(rows[800:], grades[800:])])
        > 0.98
    )
    assert (
        np.mean(
            [abs(row.severity - grade) for row, grade in zip(rows[800:], grades[800:])]
        )
        < 0.1
    )
    assert [row.toxic for row in rows[1200:]] == [True] + [False] * (
        1 + len(EDGE_CASE_TEXTS)
    )
    assert rows[0].words == "words"


def test_derives_severity_grades_from_binary_labels(spark):
    rng = random.Random(6)
    insults = sum(INSULTS.values(), [])
    insult_counts = [rng.choice([0, 0, 0, 1, 2, 3, 4]) for _ in range(900)]
    docs_df = create_documents_df(
        spark,
        [
            " ".join(generate_non_toxic_words(rng, 30) + rng.sample(insults, count))
            for count in insult_counts
        ],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, min(count, 1)) for doc_id, count in enumerate(insult_counts)],
        LABEL_SCHEMA,
    )
    rows = (
        predict_severity(
            docs_df,
            fit_severity_model(docs_df, labels_df, raise_at=[3], max_labels=600),
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.grade for row in rows] == [
        (count > 0) + (count >= 3) for count in insult_counts
    ]


def test_detects_every_term_in_large_toxic_vocabulary(spark):
    rng = random.Random(7)
    # Generate 1,331 synthetic insults.
    insults = ["zz" + "".join(letters) for letters in product("klmnopqrstu", repeat=3)]
    suffixes = insults * 5 + [""] * 14_000
    training_df = create_documents_df(
        spark,
        [" ".join([*generate_non_toxic_words(rng, 4), suffix]) for suffix in suffixes],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(bool(suffix))) for doc_id, suffix in enumerate(suffixes)],
        LABEL_SCHEMA,
    )
    held_out_df = create_documents_df(
        spark,
        [
            " ".join([*generate_non_toxic_words(rng, 4), suffix])
            for suffix in insults + [""] * 500
        ],
    )
    rows = (
        predict_severity(held_out_df, fit_severity_model(training_df, labels_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.toxic for row in rows] == [True] * len(insults) + [False] * 500


@pytest.mark.parametrize(
    ("texts", "labels"),
    [
        ([], []),
        (["a", None], []),
        (["a", "b"], [(0, 1), (1, 1)]),
        (["a", None, ""], [(0, 1), (1, 0), (2, 0)]),
    ],
)
def test_predicts_non_toxic_with_insufficient_training_data(spark, texts, labels):
    docs_df = create_documents_df(spark, texts)
    model = fit_severity_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), raise_at=[2]
    )
    assert [row.toxic for row in predict_severity(docs_df, model).collect()] == [
        False
    ] * len(texts)


def test_query_scores_all_documents_and_agrees_with_labels(
    spark, sample_dir, sample_rows
):
    predictions = {
        row.doc_id: row.toxic for row in toxicity_severity(spark, sample_dir).collect()
    }
    assert len(predictions) == len(sample_rows("documents"))
    assert (
        np.mean(
            [
                predictions[label["doc_id"]] == label["toxic"]
                for label in sample_rows("labels")
            ]
        )
        > 0.97
    )
