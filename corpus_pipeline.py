"""Pipeline that converts raw documents into training tokens.

Each stage is a function of ``(spark, docs, data_dir)`` that processes the full output of the previous stage. Every
stage except the last preserves its input columns. Empty input produces empty output.

When run as a script, it takes a data directory and a target directory, and resumes after the last completed stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinwake.llm.bpe import encode_texts
from coinwake.llm.decontamination import drop_contaminated
from coinwake.llm.jaccard_join import drop_near_duplicates
from coinwake.llm.language_id import (
    fit_language_id_model,
    filter_by_language,
    read_pieces,
)
from coinwake.llm.queries import (
    BPE_FILE,
    PIECE_FILE,
    read_table,
    resolve_tokenizer_path,
)
from coinwake.llm.steps import load_or_compute
from coinwake.llm.substring_dedup import strip_repeated_passages
from coinwake.scratch import scratch_path
from coinwake.session import build_session
from coinwake.sources.files import FileSystem


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents, and drop documents it cannot classify confidently.

    Texts that are null or contain no letters are dropped. A null ``lang`` does not exclude a document; if no
    document is labelled, only those texts are dropped.
    """
    model = fit_language_id_model(docs, read_pieces(resolve_tokenizer_path(PIECE_FILE)))
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the lowest ID per cluster.

    Exact duplicate rows are reduced to one. Rows with no words or a null ID are not clustered and are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and drop documents that lose all their words.

    ``n_chars`` is recomputed from the remaining text. Null texts and rows with a null ID are left unchanged.
    """
    deduped_df = strip_repeated_passages(docs, window=50)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Each row is checked on its own text, regardless of its ID. Rows with null text are kept.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids`` for every row, plus a digest of the decoded text for downstream checks.

    A null text has no tokens.
    """
    encoded_df = encode_texts(
        docs.select("doc_id", "text"), resolve_tokenizer_path(BPE_FILE), decode=True
    )
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        digest,
    )


STAGES = [
    ("language_id", filter_languages),
    ("ngram_jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage reads the previous stage's Parquet output."""
    *_, tokens_df = prepare_corpus(
        spark, sf_dir, scratch_path(spark, "corpus")
    ).values()
    return tokens_df


def prepare_corpus(
    spark: SparkSession, data_dir: str, target: str
) -> dict[str, DataFrame]:
    """Write each stage's output to ``target/<stage name>``, and return the outputs by name, in stage order.

    Completed stages are not recomputed, so an interrupted run loses at most one stage. A target is tied to
    a single data directory, whose tables must not change between runs.
    """
    fs = FileSystem(spark, target)
    origin_path = f"{target}/_origin.txt"
    docs = read_table(spark, data_dir, "documents")
    outputs = {}
    if not fs.exists(origin_path):
        fs.write_text(origin_path, data_dir)
    elif (recorded_data_dir := fs.read_text(origin_path)) != data_dir:
        raise ValueError(
            f"{target} was made from {recorded_data_dir}; give {data_dir} a new target"
        )
    for name, stage in STAGES:
        docs = outputs[name] = load_or_compute(
            spark, f"{target}/{name}", partial(stage, spark, docs, data_dir)
        )
    return outputs


def main(argv: list[str] | None = None) -> None:
    """Prepare a corpus and print the document count after each stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--target", required=True, help="the folder that gets one table per stage"
    )
    args = parser.parse_args(argv)
    for name, output_df in prepare_corpus(
        build_session("corpus-pipeline"), args.data_dir, args.target
    ).items():
        print(f"{name}: {output_df.count()} documents")


if __name__ == "__main__":
    main()
