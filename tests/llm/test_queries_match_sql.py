"""Compare the corpus queries with DuckDB on synthetic edge-case data."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coinwake.llm import queries, queries_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    join_with_random_whitespace,
)
from tests.support import assert_matches_sql

QUERIES = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.similar_documents: queries_sql.SIMILAR_DOCUMENTS,
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    rng = random.Random(15)
    data_dir = tmp_path_factory.mktemp("corpus")
    passages = [generate_words(rng, length) for length in (3, 10, 25, 50, 140)]
    texts = EDGE_CASE_TEXTS * 2
    for _ in range(80):
        words = apply_random_edits(
            rng, rng.choice(passages), rng.randrange(2)
        ) + generate_words(rng, rng.choice([0, 0, 2, 30]))
        texts.append(
            rng.choice(["", "\v", " \n"]) + join_with_random_whitespace(rng, words)
        )
    components = [0.0, 0.25, -0.25, 1 / 64, -1e-9, 3.0] * 30 + [
        None,
        math.nan,
        math.inf,
    ]
    vectors = [None, *(rng.choices(components, k=4) for _ in range(200))]
    items = [None, "", "One", *map(" ".join, passages * 3)]
    ids = rng.sample(range(-100, 100), len(texts))
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {
            "page_id": ids,
            "url": [
                f"http://a.invalid/{page_id}" if page_id % 7 else None
                for page_id in ids
            ],
            "html": texts,
        },
        "benchmark": {"item_id": range(len(items)), "text": items},
        "embeddings": {
            "vec_id": range(-100, 101),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql_on_edge_cases(spark, corpus_dir, query):
    assert_matches_sql(query(spark, corpus_dir), QUERIES[query], corpus_dir)
