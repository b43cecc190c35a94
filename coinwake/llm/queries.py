"""Queries that run the corpus operators on full tables in a data directory. Each takes ``(spark, data_dir)``.

Texts and token lists are reported as digests, so that results stay small and can be compared between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinwake.llm.bpe import encode_texts
from coinwake.llm.decontamination import find_contamination
from coinwake.llm.jaccard_join import near_duplicate_groups
from coinwake.llm.language_id import (
    fit_language_id_model,
    identify_language,
    read_pieces,
)
from coinwake.llm.sharding import fit_kd_tree, with_slots
from coinwake.llm.steps import store
from coinwake.llm.substring_dedup import remove_repeated_passages
from coinwake.llm.top_k import quantize, top_k
from coinwake.llm.toxicity import fit_severity_model, predict_severity
from coinwake.llm.url_filter import Rule, classify_urls, looks_like_spam
from coinwake.llm.warc import (
    pages_to_chunks,
    extract_page_id,
    read_archives,
    write_archives,
)
from coinwake.scratch import scratch_path

BPE_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match ten-word benchmark windows, with a digest of the matched item ids."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.array_sort(F.col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the spam statistics of its path template."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), looks_like_spam(F.col("html")), URL_RULES
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document from 0 (harmless) to 3. Toxic labels are raised at three and five offensive words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = fit_severity_model(docs, labels, raise_at=(3, 5))
    return predict_severity(docs, model).select(
        "doc_id", "toxic", "toxic_probability", "severity", "grade"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read back each record's metadata."""
    archives = write_archives(
        pages_to_chunks(read_table(spark, data_dir, "pages")),
        scratch_path(spark, "archives"),
    )
    digest = F.when(F.col("error").isNull(), F.col("running_digest")).otherwise(
        F.raise_error(F.col("error"))
    )
    return (
        read_archives(archives)
        .filter("is_last")
        .select(
            extract_page_id("record_id").alias("page_id"),
            "payload_bytes",
            F.when(F.col("record_type") == "revisit", F.col("payload_digest"))
            .otherwise(digest)
            .alias("payload_digest"),
            "record_type",
            extract_page_id("refers_to").alias("refers_to"),
        )
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents by language, source and length into 24 shards of roughly equal byte size."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    stats = {
        "size": F.length(text_bytes).cast("long") + 8,
        "text_crc32": F.crc32(text_bytes),
    }
    docs = store(
        read_table(spark, data_dir, "documents")
        .withColumns(stats)
        .select("doc_id", "lang", "source", *stats)
    )
    tree = fit_kd_tree(
        docs, [F.col("lang"), F.col("source"), F.log("size")], F.col("size"), shards=24
    )
    return with_slots(tree.assign(docs)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove fifty-word passages that appear in an earlier document, and return a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=50
    )
    remaining_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of three-word shingles have a Jaccard similarity of at least 0.9."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, with vectors quantized to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, resolve_tokenizer_path(BPE_FILE), decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.col("token_ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding a third out of training to measure accuracy."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = fit_language_id_model(
        docs.filter("NOT held_out"), read_pieces(resolve_tokenizer_path(PIECE_FILE))
    )
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _digest(strings: Column, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, strings), 256)
