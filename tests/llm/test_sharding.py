import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from coinwake.llm.queries import balanced_shards
from coinwake.llm.sharding import fit_kd_tree, with_slots, write_shards
from tests.llm.corpus import with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, source string, year double, bytes long"


def get_shard_sizes(rows, size_col):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += max(row[size_col] or 0, 0)
    return sizes


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_splits_at_weighted_median(spark):
    rng = random.Random(7)
    rows = [
        (doc_id, None, float(doc_id), rng.randrange(1, 1000)) for doc_id in range(9_000)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    tree = fit_kd_tree(
        docs_df, [F.col("source"), F.col("year")], F.col("bytes"), shards=2, tolerance=0
    )
    left_ids = sorted(
        row.doc_id for row in tree.assign(docs_df).filter("shard = 0").collect()
    )

    def compute_imbalance(split_index):
        return abs(
            sum(row[3] for row in rows[:split_index])
            - sum(row[3] for row in rows[split_index:])
        )

    assert left_ids == list(range(len(left_ids)))
    assert compute_imbalance(len(left_ids)) <= min(
        compute_imbalance(len(left_ids) - 1), compute_imbalance(len(left_ids) + 1)
    )


def test_shards_meet_target_size_and_preserve_locality_with_ties_and_edge_cases(
    spark, many_slices, tmp_path
):
    rng = random.Random(8)
    rows = [
        (
            doc_id,
            rng.choice(["hot"] * 4 + ["a", "b", None]),
            float(rng.randrange(30)),
            rng.randrange(50, 150),
        )
        for doc_id in range(3000)
    ]
    edge_case_rows = [
        (None, "", None, None),
        (-1, "a", float("nan"), -5),
        (-2, "b", float("-inf"), 0),
        rows[0],
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows + edge_case_rows, DOCUMENT_SCHEMA)
    )
    tree = fit_kd_tree(
        docs_df, [F.col("source"), F.col("year")], F.col("bytes"), target_bytes=45_000
    )
    assigned_rows = with_slots(tree.assign(docs_df)).collect()

    sizes = get_shard_sizes(assigned_rows, "bytes")
    assert (
        len(assigned_rows) == 3004
        and assigned_rows[0]["keys"] == "keys"
        and assigned_rows[0].row == "row"
    )
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) < min(
        45_000, 1.02 * min(sizes.values())
    )
    assert_contiguous_slots(assigned_rows)
    # Rows with the same key only span shards at a split boundary, and there are just six splits.
    key_shard_pairs = {(row.source, str(row.year), row.shard) for row in assigned_rows}
    assert len(key_shard_pairs) < 2 * len(
        {key_shard[:2] for key_shard in key_shard_pairs}
    )

    write_shards(docs_df, tree, str(tmp_path / "shards"))
    assert (
        get_shard_sizes(spark.read.parquet(str(tmp_path / "shards")).collect(), "bytes")
        == sizes
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", 1e308, 10**9), (2, "a", -1e308, 1), (3, None, 0.0, 1)]]
)
def test_fewer_rows_than_shards(spark, rows):
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    assigned_rows = with_slots(
        fit_kd_tree(docs_df, [F.col("year")], F.col("bytes"), shards=4).assign(docs_df)
    ).collect()
    assert len(assigned_rows) == len(rows) and all(
        0 <= row.shard < 4 for row in assigned_rows
    )
    assert_contiguous_slots(assigned_rows)


def test_query_produces_balanced_shards(spark, sample_dir, sample_rows):
    rows = balanced_shards(spark, sample_dir).collect()
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode() for doc in sample_rows("documents")
    }
    assert sorted(row[:4] for row in rows) == sorted(
        (doc_id, len(text) + 8, crc32(text), "bytes") for doc_id, text in texts.items()
    )
    sizes = get_shard_sizes(rows, "size")
    max_row_size = max(row.size for row in rows)
    assert sorted(sizes) == list(range(24)) and all(
        abs(size - sizes.total() / 24) <= max_row_size for size in sizes.values()
    )
    assert_contiguous_slots(rows)
