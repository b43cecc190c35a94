"""Similar pairs and near-duplicate groups from an exact, trie-based Jaccard join on word shingles.

Shingles are sorted in one global order, rarest first. Two similar sets must share a prefix element, so only prefixes
are shuffled to generate candidates. Candidate documents are assigned to a *cell*, where their ordered sets are stored
in a trie and joined in a single pruned traversal (``set_trie``).

Identical sets are deduplicated before the join. A cell that is too large for one task is first joined in small random
partitions, which connects a large cluster of near duplicates in linear time. Only documents outside the largest
component are then compared with the whole cell, tile by tile, so connectivity is preserved and no task holds more
than one tile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.llm.arrays import lengths_to_offsets, concat_ranges
from coinwake.llm.census import count_common_ngrams, hash_to_slots
from coinwake.llm.set_trie import trie_join
from coinwake.llm.steps import (
    keeps_only_result,
    store,
    store_for_join,
    store_with_metric,
)
from coinwake.llm.words import (
    hash_ngrams,
    hash_words,
    sort_and_deduplicate,
    split_words,
    window_starts,
)
from coinwake.operators.graph import find_connected_components

_SIGNATURE_SCHEMA = "doc_id long, size long, digest binary, prefix array<long>"
# Shingles per unit of task load. Every document counts as at least one unit.
_SHINGLES_PER_UNIT = 512
# Load of one side of a tile, as a multiple of the load of a first-pass partition.
_PARTS_PER_SIDE = 8
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class _Shingler:
    """Converts texts to ordered shingle sets. ``levels`` holds log-scaled n-gram counts."""

    width: int
    threshold: Fraction
    levels: Broadcast

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array of sorted keys, each an 8-bit frequency rank followed by a 56-bit shingle hash.

        Shingles found in the frequency table sort last. The rest are ranked by the frequency of their words.
        """
        words = split_words(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        padding = np.where(word_counts > 0, np.maximum(self.width - word_counts, 0), 0)
        hashes = np.insert(hash_words(words), np.repeat(words.offsets[1:], padding), 0)
        starts, offsets = window_starts(
            lengths_to_offsets(word_counts + padding), self.width
        )
        shingles = hash_ngrams(hashes, self.width)[starts]
        levels = self.levels.value[hash_to_slots(shingles)]
        cumsum = lengths_to_offsets(
            self.levels.value[hash_to_slots(hash_ngrams(hashes, 1))]
        )
        rank = np.where(
            levels > 0,
            192 + levels,
            (cumsum[starts + self.width] - cumsum[starts]) * 3 // self.width,
        )
        return sort_and_deduplicate(
            rank.astype(np.uint64) << 56 | shingles >> 8, offsets
        )


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, part_load: int = 64
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row, labelling each connected component by its minimum id.

    Text is ASCII-lowercased and split on ASCII whitespace. Each document becomes a set of ``width``-word shingles,
    compared by hash; a shorter document is a single shingle. Two documents are connected if the Jaccard similarity of
    their sets is at least ``threshold``, which is applied as an exact fraction.

    Text that is null or has no words yields an empty set and matches nothing. Rows with a null id also match nothing
    and get a null component. Rows with the same id share a component. ``part_load`` controls the work per task and
    does not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    shingling, signatures, exact_duplicates, cells = _generate_candidates(
        texts, width, threshold
    )
    components = store_for_join(
        _find_connected_components(texts, cells, shingling, part_load)
    )
    return (
        signatures.join(exact_duplicates, "doc_id", "left")
        .withColumn("node", F.coalesce("original", "doc_id"))
        .join(components, "node", "left")
        .selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(root, node) AS component_id"
        )
    )


@keeps_only_result
def similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, part_load: int = 64
) -> DataFrame:
    """Return the similarity edges behind ``near_duplicate_groups`` as ``a, b, jaccard``, with ``a`` the smaller id.

    Identical sets are represented by their minimum id, and each duplicate has one edge to it. All edges between
    distinct sets are returned, so a large cluster of near duplicates produces many; finding its group is much cheaper.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    shingling, _, exact_duplicates, cells = _generate_candidates(
        texts, width, threshold
    )
    assignments = _assign_remaining_tiles(
        cells.withColumn("root", F.col("doc_id")), part_load * _PARTS_PER_SIDE
    )
    edges = _join_tiles(texts, assignments, shingling, spanning=False).distinct()
    return edges.union(exact_duplicates.select("original", "doc_id", F.lit(1.0)))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each group from ``near_duplicate_groups``, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, width, threshold).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy(
        "doc_id", F.expr("doc_id = component_id AS stays")
    ).count()
    flagged_ids, has_duplicate_ids = store_with_metric(
        id_counts.filter("count > 1 OR NOT stays"), "bool_or(stays)"
    )
    unique_docs = docs.join(
        store_for_join(flagged_ids.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])
    if not has_duplicate_ids:
        return unique_docs
    duplicate_id_docs = docs.join(
        store_for_join(flagged_ids.filter("stays").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unique_docs.union(
        duplicate_id_docs.select(docs["*"]).dropDuplicates(["doc_id", "text"])
    )


def _generate_candidates(
    texts: DataFrame, width: int, threshold: float
) -> tuple[_Shingler, DataFrame, DataFrame, DataFrame]:
    """Determine the shingle order, then materialise signatures, exact duplicates and the other documents' cells."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    counts = count_common_ngrams(texts, partial(_hash_words_and_shingles, width=width))
    levels = texts.sparkSession.sparkContext.broadcast(
        np.log2(1 + counts).astype(np.uint8)
    )
    shingling = _Shingler(
        width, Fraction(threshold).limit_denominator(1_000_000), levels
    )

    signatures = store(
        texts.mapInArrow(
            partial(_compute_signatures, shingling=shingling), _SIGNATURE_SCHEMA
        )
    )
    eligible = signatures.filter("doc_id IS NOT NULL AND size > 0")
    exact_duplicates = store_for_join(_find_exact_duplicates(eligible))
    postings = store(
        _build_postings(
            eligible.join(exact_duplicates, "doc_id", "left_anti"), shingling.threshold
        )
    )
    return shingling, signatures, exact_duplicates, store(_assign_cells(postings))


def _hash_words_and_shingles(texts: pa.Array, width: int) -> np.ndarray:
    """Return word and shingle hashes, deduplicated within each text."""
    words = split_words(pc.ascii_lower(texts))
    hashes, sets = hash_words(words), []
    for length in {1, width}:
        starts, offsets = window_starts(words.offsets, length)
        sets.append(
            sort_and_deduplicate(hash_ngrams(hashes, length)[starts], offsets)[0]
        )
    return np.concatenate(sets)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingling: _Shingler
) -> Iterator[pa.RecordBatch]:
    """Compute each set's size, digest and prefix, which has about 25% more elements than a similar set can miss."""
    numer, denom = shingling.threshold.as_integer_ratio()
    for batch in batches:
        keys, offsets = shingling.sets(batch["text"])
        sizes = np.diff(offsets)
        prefix_lengths = np.minimum(
            sizes * (denom - numer) // denom * 5 // 4 + 3, sizes
        )
        prefixes = keys[concat_ranges(offsets[:-1], prefix_lengths)].view(np.int64)
        digests = [
            xxhash.xxh3_128_digest(keys[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(prefix_lengths).astype(np.int32), prefixes
                ),
            }
        )


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return ``doc_id, original`` for documents that have the same set as a document with a smaller id."""
    originals = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    pairs = signatures.join(
        store(originals.filter("original < last")), "digest", "left"
    )
    # An id associated with several different sets is not remapped to another id.
    by_id = pairs.groupBy("doc_id").agg(
        F.min(F.coalesce("original", "doc_id")).alias("original"),
        F.max(F.coalesce("original", "doc_id")).alias("last"),
    )
    return by_id.filter("original = last AND original < doc_id").drop("last")


def _build_postings(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``element, size_class, doc_id, size, leads`` for prefix elements shared by multiple sets.

    A set is pruned if it has more unshared elements than a similar set can miss. Otherwise it is indexed in its own
    size class, and in a lower one if that could contain a match. ``leads`` flags elements that come early enough in
    the prefix to match a larger set.
    """
    numer, denom = threshold.as_integer_ratio()
    max_missing = f"size * {denom - numer} div {denom}"
    log_step = 2 * max(-log(threshold), 0.05)
    own_class, min_class = (
        f"floor(ln({size}) / {log_step})" for size in ("size", f"size - {max_missing}")
    )
    prefix_elements = signatures.select(
        "doc_id",
        "size",
        F.size("prefix").alias("length"),
        F.posexplode("prefix").alias("place", "element"),
    )
    shared_elements = store(
        prefix_elements.groupBy("element").count().filter("count > 1").select("element")
    )
    return (
        prefix_elements.join(
            shared_elements.hint("shuffle_hash"), "element", "left_semi"
        )
        .withColumn("private", F.expr("length - count(*) OVER (PARTITION BY doc_id)"))
        .filter(f"private <= {max_missing} AND place <= {max_missing}")
        .withColumn(
            "size_class", F.expr(f"explode(sequence({min_class}, {own_class}))")
        )
        .withColumn(
            "leads",
            F.expr(
                f"size_class = {own_class} AND place <= size * {denom - numer} div {denom + numer}"
            ),
        )
        .select("element", "size_class", "doc_id", "size", "leads")
    )


def _assign_cells(postings: DataFrame) -> DataFrame:
    """Return ``cell, doc_id, load`` such that any two similar documents share a cell.

    Documents with the same element and size class form a candidate block if any of them has ``leads`` set. Each block
    is represented by its minimum id (``host``). Its cell is the minimum id that shares any block with the host, which
    merges the many overlapping blocks of a group into one cell.
    """
    blocks = postings.groupBy("element", "size_class").agg(
        F.min("doc_id").alias("host"),
        F.expr("count(*) > 1 AND bool_or(leads) AS is_needed"),
    )
    block_members = store(
        postings.join(store(blocks.filter("is_needed")), ["element", "size_class"])
        .groupBy("host", "doc_id")
        .agg(F.expr(f"max(size) div {_SHINGLES_PER_UNIT} + 1 AS load"))
    )
    host_to_cell = store(
        block_members.groupBy("doc_id").agg(F.min("host")).toDF("host", "cell")
    )
    return (
        block_members.join(host_to_cell, "host")
        .groupBy("cell", "doc_id")
        .agg(F.max("load").alias("load"))
    )


def _find_connected_components(
    texts: DataFrame, cells: DataFrame, shingling: _Shingler, part_load: int
) -> DataFrame:
    """Return ``node, root`` for connected documents, excluding the root (minimum id) of each component."""
    part_counts = cells.groupBy("cell").agg(
        F.expr(f"ceil(sum(least(load, {part_load} div 8 + 1)) / {part_load}) AS parts")
    )
    oversized, has_oversized = store_with_metric(
        part_counts.filter("parts > 1"), "count(*) > 0"
    )
    # Salt each member of an oversized cell into two partitions, so that the overlap connects the partitions.
    salts_sql = ", ".join(
        f"pmod(xxhash64(cell, doc_id, {seed}), coalesce(parts, 1))" for seed in (1, 2)
    )
    assignments = cells.join(oversized, "cell", "left").selectExpr(
        "doc_id",
        "doc_id AS root",
        "cell",
        f"explode(array_distinct(array({salts_sql}))) AS tile",
    )
    components = find_connected_components(_join_tiles(texts, assignments, shingling))
    if not has_oversized:
        return components

    components = store(components)
    members = cells.join(oversized, "cell", "left_semi").join(
        components.toDF("doc_id", "root"), "doc_id", "left"
    )
    members = store(members.withColumn("root", F.coalesce("root", "doc_id")))
    assignments = _assign_remaining_tiles(members, part_load * _PARTS_PER_SIDE)
    edges, has_edges = store_with_metric(
        _join_tiles(texts, assignments, shingling), "count(*) > 0"
    )
    return (
        find_connected_components(
            edges.select("a", "b").union(components.select("node", "root"))
        )
        if has_edges
        else components
    )


def _assign_remaining_tiles(members: DataFrame, side_load: int) -> DataFrame:
    """Assign cell members to tiles so that every pair shares a tile, unless both are in the cell's largest component.

    The largest component and the remaining documents are hashed into separate buckets (sides). A tile is a pair of
    sides, at least one of which is outside the largest component.
    """
    members = members.withColumn("load", F.least("load", F.lit(side_load // 4)))
    component_loads = members.groupBy("cell", "root").agg(F.sum("load").alias("load"))
    layouts = component_loads.groupBy("cell").agg(
        F.expr("max_by(root, struct(load, root)) AS crowd"),
        F.expr(f"ceil((sum(load) - max(load)) / {side_load}) AS outer_sides"),
        F.expr(f"ceil(max(load) / {side_load}) AS inner_sides"),
    )
    hash_sql = "xxhash64(cell, doc_id)"
    side_sql = f"if(root = crowd, outer_sides + pmod({hash_sql}, inner_sides), pmod({hash_sql}, outer_sides))"
    other_sides_sql = "array_remove(sequence(0, outer_sides + if(root = crowd, 0, inner_sides) - 1), side)"
    return (
        members.join(store(layouts.filter("outer_sides > 0")), "cell")
        .withColumn("side", F.expr(side_sql))
        .withColumn("other", F.expr(f"explode({other_sides_sql})"))
        .selectExpr(
            "doc_id",
            "root",
            "cell",
            "shiftleft(least(side, other), 32) + greatest(side, other) AS tile",
        )
    )


def _join_tiles(
    texts: DataFrame,
    assignments: DataFrame,
    shingling: _Shingler,
    spanning: bool = True,
) -> DataFrame:
    """Join texts to their assignments (``doc_id, root, cell, tile``) and return the similarity edges in each tile."""
    return (
        texts.join(store_for_join(assignments, "64"), "doc_id")
        .repartition("cell", "tile")
        .sortWithinPartitions("cell", "tile")
        .mapInArrow(
            partial(_find_similarity_edges, shingling=shingling, spanning=spanning),
            "a long, b long, jaccard double",
        )
    )


def _find_similarity_edges(
    batches: Iterator[pa.RecordBatch], shingling: _Shingler, spanning: bool
) -> Iterator[pa.RecordBatch]:
    edges = []
    for _, tile in groupby(
        _iter_tile_sets(batches, shingling), key=lambda assignment: assignment[:2]
    ):
        _, _, doc_ids, roots, sets = zip(*tile)
        offsets = lengths_to_offsets([len(keys) for keys in sets])
        for *pair, jaccard in trie_join(
            np.concatenate(sets),
            offsets,
            np.array(roots),
            shingling.threshold,
            spanning,
        ):
            a, b = sorted(doc_ids[row] for row in pair)
            edges.append({"a": a, "b": b, "jaccard": jaccard})
            if len(edges) == _EDGES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(edges)
                edges = []
    if edges:
        yield pa.RecordBatch.from_pylist(edges)


def _iter_tile_sets(
    batches: Iterator[pa.RecordBatch], shingling: _Shingler
) -> Iterator[tuple]:
    for batch in batches:
        keys, offsets = shingling.sets(batch["text"])
        assignment_columns = (
            batch[name].to_pylist() for name in ("cell", "tile", "doc_id", "root")
        )
        yield from zip(*assignment_columns, np.split(keys, offsets[1:-1]))
