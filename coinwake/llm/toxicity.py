"""Toxicity severity scoring with cumulative-link ordinal regression on binary bag-of-words features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.llm.arrays import (
    strings_to_buffers,
    list_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from coinwake.llm.columns import sanitize_text
from coinwake.llm.ordinal import fit_ordinal, logistic
from coinwake.llm.steps import store, configure_arrow_batch_size, with_struct_fields
from coinwake.llm.words import hash_ranges, extract_letter_words, sort_and_deduplicate
from coinwake.scratch import temporary_steps

# Minimum z-score for feature selection: the fraction of a word's texts above some grade must differ from the
# overall fraction by at least this many standard errors.
_MIN_FEATURE_SCORE = 2.5
# A word is offensive if at least this fraction of its texts are toxic, and the probability of that many being toxic
# by chance is below this significance level.
_OFFENSIVE_SHARE, _BY_CHANCE = 0.95, 1e-6


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model: sorted hashes of ``words``, their ``weights``, sorted ``grades`` and the grade ``thresholds``."""

    words: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the ``predict_severity`` columns for a batch of texts as a struct array."""
        word_indices, offsets = _lookup_word_indices(
            self.words, _hash_distinct_words(texts)
        )
        scores = np.bincount(
            offsets_to_row_indices(offsets), self.weights[word_indices], len(texts)
        )
        exceedance_probs = logistic(scores[:, None] - self.thresholds)
        toxic_probability = exceedance_probs.max(axis=1, initial=0.0)
        columns = {
            "severity": self.grades[0] + exceedance_probs @ np.diff(self.grades),
            "grade": self.grades[(exceedance_probs >= 0.5).sum(axis=1)].astype(
                np.int32
            ),
            "toxic_probability": toxic_probability,
            "toxic": toxic_probability >= 0.5,
        }
        return pa.record_batch(columns).to_struct_array()


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    raise_at: Sequence[int] = (),
    max_labels: int = 50_000,
    l1: float = 0.3,
    l2: float = 0.01,
) -> SeverityModel:
    """Fit a severity model on ``labels`` (``doc_id, grade``), where the lowest integer grade means non-toxic.

    ``raise_at`` derives severity levels from binary labels: a toxic text moves up one grade for each of these
    thresholds that its count of distinct offensive words reaches. Offensive words are learned from the labels.

    Training uses the full text of a hash-based sample of at most ``max_labels`` labelled documents. Every word that is
    informative about the grade is a candidate feature, and the ``l1`` penalty selects among them. Labels containing a
    null are ignored, and duplicate ids keep the highest grade. With fewer than two distinct grades, the model predicts
    non-toxic for every text.
    """
    configure_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.select("doc_id", F.col("grade").cast("int")).dropna()
    doc_grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    with temporary_steps(docs.sparkSession):
        sample = F.broadcast(
            store(doc_grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
        )
        word_sets = F.arrow_udf(_hash_distinct_words, "array<long>")(
            sanitize_text()
        ).alias("words")
        examples = store(
            docs.select("doc_id", "text")
            .join(sample, "doc_id")
            .select("doc_id", "grade", word_sets)
        )
        grade_counts = dict(examples.groupBy("grade").count().collect())
        if len(grade_counts) < 2:
            return SeverityModel(
                np.zeros(0, np.int64),
                np.zeros(0),
                np.array([min(grade_counts, default=0)]),
                np.zeros(0),
            )
        vocabulary = _select_informative_words(examples, grade_counts)
        grades, feature_columns = _build_design_matrix(examples, vocabulary)

    grades, levels = np.unique(
        _escalate_grades(grades, feature_columns, raise_at), return_inverse=True
    )
    weights, thresholds = fit_ordinal(feature_columns, levels, l1, l2)
    return SeverityModel(
        vocabulary[weights != 0], weights[weights != 0], grades, thresholds
    )


def predict_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (the expected grade), ``grade`` (the median grade), ``toxic_probability`` and ``toxic``.

    ``toxic_probability`` is the probability of any grade above the lowest, and ``toxic`` is true when it is at least
    0.5. Predictions depend only on the text, which is never truncated, and each distinct word counts once. Null text
    is treated as empty.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("severity double, grade int, toxic_probability double, toxic boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return with_struct_fields(docs, predict.asNondeterministic()(sanitize_text()))


def _hash_distinct_words(texts: pa.Array) -> pa.Array:
    """Return the hashes of each text's distinct words."""
    vocabulary, word_indices, offsets = extract_letter_words(texts)
    data, byte_offsets = strings_to_buffers(vocabulary)
    word_indices, offsets = sort_and_deduplicate(word_indices, offsets)
    hashes = hash_ranges(data, byte_offsets[:-1], byte_offsets[1:]).view(np.int64)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes[word_indices])


def _lookup_word_indices(
    vocabulary: np.ndarray, word_sets: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's indices into the sorted ``vocabulary`` and the row offsets, dropping unknown words."""
    hashes = word_sets.flatten().to_numpy()
    indices = np.searchsorted(vocabulary, hashes)
    in_vocabulary = (indices < len(vocabulary)) & (
        np.append(vocabulary, 0)[indices] == hashes
    )
    return (
        indices[in_vocabulary],
        lengths_to_offsets(in_vocabulary)[list_offsets(word_sets)],
    )


def _select_informative_words(
    examples: DataFrame, grade_counts: dict[int, int]
) -> np.ndarray:
    """Return the sorted hashes of all words that help predict whether a text exceeds some grade threshold."""
    max_z_score = F.lit(0.0)
    for grade in sorted(grade_counts)[:-1]:
        base_rate = sum(
            count for other, count in grade_counts.items() if other > grade
        ) / sum(grade_counts.values())
        residual = F.count_if(F.col("grade") > grade) - base_rate * F.count("*")
        max_z_score = F.greatest(
            max_z_score,
            F.abs(residual) / F.sqrt(base_rate * (1 - base_rate) * F.count("*")),
        )
    informative_words = (
        examples.select("grade", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(max_z_score.alias("evidence"), F.count("*").alias("texts"))
        .filter(f"evidence >= {_MIN_FEATURE_SCORE} AND texts > 1")
        .select("word")
    )
    return np.sort(informative_words.toArrow()["word"].to_numpy())


def _build_design_matrix(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Collect each sampled document's grade and, for each vocabulary word, the indices of the rows containing it."""

    @F.arrow_udf("array<int>")
    def to_word_indices(word_sets: pa.Array) -> pa.Array:
        word_indices, offsets = _lookup_word_indices(vocabulary, word_sets)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), word_indices.astype(np.int32)
        )

    indexed = examples.withColumn("words", to_word_indices("words"))
    table = (
        indexed.groupBy("doc_id", "grade")
        .agg(F.max("words").alias("words"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_features = table["words"].combine_chunks()
    features = doc_features.flatten().to_numpy()
    row_indices = offsets_to_row_indices(list_offsets(doc_features))[
        np.argsort(features, kind="stable")
    ]
    return (
        table["grade"].to_numpy(),
        np.split(
            row_indices, np.cumsum(np.bincount(features, minlength=len(vocabulary)))
        )[:-1],
    )


def _escalate_grades(
    grades: np.ndarray, feature_columns: list[np.ndarray], raise_at: Sequence[int]
) -> np.ndarray:
    is_toxic = grades > grades.min()
    offensive_counts = np.zeros(len(grades), np.int64)
    for rows in feature_columns:
        labels = is_toxic[rows]
        offensive_counts[rows] += (
            labels.mean() >= _OFFENSIVE_SHARE
            and is_toxic.mean() ** labels.sum() < _BY_CHANCE
        )
    return grades + is_toxic * np.searchsorted(
        np.sort(raise_at), offensive_counts, "right"
    )
