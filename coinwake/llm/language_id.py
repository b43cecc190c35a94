"""Language identification with unigram models marginalised over segmentations.

Each language assigns a probability to every piece in a fixed vocabulary. The likelihood of a text is the sum over all
its segmentations. Pieces never cross word boundaries, so the sum factorises over words, and the forward algorithm
computes it once per distinct word in a batch. Probabilities are learned by expectation maximisation (EM) over word
counts, also using all segmentations. The vocabulary itself is never trained.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.llm.arrays import changes, offsets_to_row_indices
from coinwake.llm.columns import sanitize_text
from coinwake.llm.lattice import build_lattice, build_piece_trie
from coinwake.llm.steps import (
    unique_column_name,
    store,
    configure_arrow_batch_size,
    with_struct_fields,
)
from coinwake.llm.words import extract_letter_words
from coinwake.scratch import temporary_steps

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Additive smoothing for expected piece counts, so that no text has zero probability in any language.
_SMOOTHING = 0.05
# Words in a text are far from independent, so its score uses the evidence of at most this many average words.
_EVIDENCE_WORDS = 3
# Lattice size budget: each chunk of words holds about this many bytes divided by the number of languages.
_LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class LanguageIdModel:
    """Model parameters: sorted ``languages``, their ``log_priors``, and ``log_probabilities`` with a row per piece."""

    languages: list[str]
    log_priors: np.ndarray
    pieces: list[bytes]
    log_probabilities: np.ndarray


def read_pieces(model_file: str) -> list[bytes]:
    """Read a SentencePiece vocabulary, replacing the word boundary marker with a space and adding byte fallbacks."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = {model.id_to_piece(i).replace("▁", " ").encode() for i in regular_ids}
    return sorted(pieces | {bytes([byte]) for byte in range(0xFF)})


def fit_language_id_model(
    docs: DataFrame,
    pieces: list[bytes],
    documents_per_language: int = 10_000,
    iterations: int = 3,
) -> LanguageIdModel:
    """Fit a model on the rows where both ``text`` and ``lang`` are non-null.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by text hash. Sampled
    texts are used in full. Only one value per piece and language is collected to the driver.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labelled = (
        docs.select("text", "lang")
        .dropna()
        .select(sanitize_text().alias("text"), sanitize_text("lang").alias("lang"))
    )
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    log_probabilities = np.full((len(pieces), len(doc_counts)), -np.log(len(pieces)))
    if not doc_counts:
        return LanguageIdModel([], np.zeros(0), pieces, log_probabilities)

    indexed = labelled.select(
        "text",
        (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1)
        .cast("int")
        .alias("language"),
    )
    sample = indexed.filter(
        F.pmod(F.xxhash64("text"), F.get(F.lit(list(doc_counts.values())), "language"))
        < documents_per_language
    )
    sc = docs.sparkSession.sparkContext
    trie = sc.broadcast(build_piece_trie(pieces))
    with temporary_steps(docs.sparkSession):
        partial_counts = sample.mapInArrow(
            _count_words, "language int, word string, count long"
        )
        word_counts = store(
            partial_counts.groupBy("language", "word").agg(
                F.sum("count").alias("count")
            )
        )
        for _ in range(iterations):
            log_probabilities = _reestimate_piece_probabilities(
                word_counts, trie, sc.broadcast(log_probabilities)
            )
    class_counts = np.array(list(doc_counts.values()))
    return LanguageIdModel(
        list(doc_counts),
        np.log(class_counts / class_counts.sum()),
        pieces,
        log_probabilities,
    )


def identify_language(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred``, the most probable language of the whole text, and ``score``, its posterior probability.

    The posterior is temperature-scaled by length, so a long text that mixes languages evenly scores low. Only letters
    are used, after lowercasing. Ties resolve to the first language. Text that is null or has no letters gets ``und``
    with score 0, as does every text if the model has no languages.
    """
    return with_struct_fields(docs, _build_prediction_column(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    min_score: float = 0.8,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the rows predicted to be in one of ``languages`` with a score of at least ``min_score``, unchanged.

    ``languages`` defaults to all languages in the model. Rows whose text is null or has no letters are dropped.
    """
    prediction_col = unique_column_name(docs, "prediction")
    is_target_language = F.col(prediction_col)["lang_pred"].isin(
        model.languages if languages is None else languages
    )
    is_confident = (F.col(prediction_col)["score"] >= min_score) & (
        F.col(prediction_col)["score"] > 0
    )
    return (
        docs.withColumn(prediction_col, _build_prediction_column(docs, model))
        .filter(is_target_language & is_confident)
        .drop(prediction_col)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, word_ids, offsets = extract_letter_words(batch["text"])
        languages = batch["language"].to_numpy()[offsets_to_row_indices(offsets)]
        pair_keys, counts = np.unique(
            word_ids.astype(np.int64) * MAX_LANGUAGES + languages, return_counts=True
        )
        word_ids, languages = np.divmod(pair_keys, MAX_LANGUAGES)
        yield pa.record_batch(
            {
                "language": languages.astype(np.int32),
                "word": words.take(word_ids),
                "count": counts,
            }
        )


def _reestimate_piece_probabilities(
    word_counts: DataFrame, trie: Broadcast, current: Broadcast
) -> np.ndarray:
    """Run one EM iteration, normalising the current model's expected piece counts into new log probabilities."""
    partial_counts = word_counts.mapInArrow(
        partial(_compute_expected_counts, trie=trie, current=current),
        "cell long, uses double",
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    smoothed_counts = np.full(current.value.shape, _SMOOTHING)
    smoothed_counts.flat[total_counts["cell"].to_numpy()] += total_counts[
        "uses"
    ].to_numpy()
    current.unpersist()
    return np.log(smoothed_counts / smoothed_counts.sum(axis=0))


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], trie: Broadcast, current: Broadcast
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(current.value.size)
    for batch in batches:
        lattice = build_lattice(batch["word"], *trie.value)
        flat_indices = (
            lattice.pieces * current.value.shape[1]
            + batch["language"].to_numpy()[lattice.words]
        )
        edge_posteriors = lattice.edge_shares(current.value.ravel()[flat_indices])
        np.add.at(
            expected_counts,
            flat_indices,
            edge_posteriors * batch["count"].to_numpy()[lattice.words],
        )
    yield pa.record_batch(
        {
            "cell": np.flatnonzero(expected_counts),
            "uses": expected_counts[expected_counts != 0],
        }
    )


def _build_prediction_column(docs: DataFrame, model: LanguageIdModel) -> F.Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (build_piece_trie(model.pieces), model.log_probabilities)
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        words, word_ids, offsets = extract_letter_words(texts)
        rows = offsets_to_row_indices(offsets)
        has_letters = np.diff(offsets) > 0
        word_scores = _compute_word_log_likelihoods(words, *broadcast_model.value)
        log_joint = log_priors + np.column_stack(
            [np.bincount(rows, scores[word_ids], len(texts)) for scores in word_scores]
        )
        temperature = np.maximum(np.diff(offsets) / _EVIDENCE_WORDS, 1)[:, None]
        posterior = 1 / np.exp(
            (log_joint - log_joint.max(axis=1, keepdims=True)) / temperature
        ).sum(axis=1)
        best = np.where(has_letters, log_joint.argmax(axis=1), len(log_priors))
        return pa.record_batch(
            {"lang_pred": labels.take(best), "score": posterior * has_letters}
        ).to_struct_array()

    return predict.asNondeterministic()(sanitize_text())


def _compute_word_log_likelihoods(
    words: pa.Array, trie: tuple, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood of every word, with one row per language."""
    n_languages = log_probabilities.shape[1]
    chunk_ids = (
        np.cumsum(pc.binary_length(words).to_numpy(), dtype=np.int64)
        * n_languages
        // _LATTICE_CELLS
    )
    log_likelihoods = np.zeros((n_languages, len(words)))
    for start, end in pairwise(
        [*np.flatnonzero(changes(chunk_ids)).tolist(), len(words)]
    ):
        log_likelihoods[:, start:end] = (
            build_lattice(words[start:end], *trie).log_totals(log_probabilities).T
        )
    return log_likelihoods
