import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coinwake.llm.arrays import lengths_to_offsets
from coinwake.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from coinwake.llm.queries import similar_documents
from coinwake.llm.set_trie import trie_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    join_with_random_whitespace,
    with_conflicting_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1 if words else 0)
    }


def find_similar_pairs(sets, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if 0 < numerator * max(len(a), len(b)) <= denominator * min(
            len(a), len(b)
        ) and denominator * len(a & b) >= numerator * len(a | b):
            yield i, j


def label_connected_components(labels, pairs):
    labels = np.array(labels)
    for i, j in pairs:
        labels[np.isin(labels, labels[[i, j]])] = min(labels[i], labels[j])
    return labels.tolist()


def brute_force_clusters(ids, texts, width, threshold):
    shingle_sets = [shingles(text, width) for text in texts]
    return sorted(
        zip(
            ids,
            map(len, shingle_sets),
            label_connected_components(
                ids, find_similar_pairs(shingle_sets, threshold)
            ),
        )
    )


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7)), st.integers(0, 20)),
        min_size=1,
        max_size=25,
    ),
    st.sampled_from([0.3, 0.5, 0.8, 1]),
)
@settings(deadline=None, max_examples=300)
def test_trie_join_matches_brute_force_pairs_and_components(rows, threshold):
    sets, groups = zip(*rows)
    sets = [
        {20 * element + offset for element in elements for offset in range(20)}
        for elements in sets
    ]
    elements = np.array(
        [element for members in sets for element in sorted(members)], np.uint64
    )
    args = (
        elements,
        lengths_to_offsets(list(map(len, sets))),
        np.array(groups),
        Fraction(str(threshold)),
    )
    spanning_edges, all_edges = (
        [tuple(sorted(edge[:2])) for edge in trie_join(*args, spanning)]
        for spanning in (True, False)
    )
    expected_pairs = [
        (i, j) for i, j in find_similar_pairs(sets, threshold) if groups[i] != groups[j]
    ]
    assert sorted(all_edges) == expected_pairs and set(spanning_edges) <= set(
        expected_pairs
    )
    assert label_connected_components(
        groups, spanning_edges
    ) == label_connected_components(groups, expected_pairs)
    assert len(spanning_edges) == len(set(groups)) - len(
        set(label_connected_components(groups, expected_pairs))
    )


@pytest.mark.parametrize(
    ("width", "threshold", "part_load"), [(3, 0.9, 2), (5, 0.8, 64), (1, 0.5, 3)]
)
def test_groups_match_brute_force_regardless_of_partitioning(
    spark, width, threshold, part_load
):
    rng = random.Random(width)
    cluster_base, chain_words, boilerplate, long_doc = (
        generate_words(rng, 90),
        generate_words(rng, 120),
        generate_words(rng, 40),
        generate_words(rng, 20_000, 10**6),
    )
    texts = EDGE_CASE_TEXTS * 2 + [
        join_with_random_whitespace(rng, long_doc),
        join_with_random_whitespace(rng, apply_random_edits(rng, long_doc, 50)),
    ]
    texts += [
        join_with_random_whitespace(
            rng, apply_random_edits(rng, cluster_base, rng.randrange(5))
        ).upper()
        for _ in range(130)
    ]
    texts += [
        join_with_random_whitespace(
            rng, boilerplate + generate_words(rng, rng.randrange(12))
        )
        for _ in range(60)
    ]
    texts += [
        join_with_random_whitespace(rng, generate_words(rng, rng.randrange(1, 9), 4))
        for _ in range(60)
    ]
    texts += [
        join_with_random_whitespace(
            rng, chain_words := apply_random_edits(rng, chain_words, 2)
        )
        for _ in range(40)
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    result_df = near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, texts, ids)),
        width,
        threshold,
        part_load,
    )
    assert sorted(result_df.collect()) == brute_force_clusters(
        ids, texts, width, threshold
    )


def test_finds_all_similar_pairs_between_distinct_sets(spark):
    rng = random.Random(14)
    base_docs = [generate_words(rng, length) for length in (30, 80, 81, 700)]
    texts = [
        " ".join(apply_random_edits(rng, rng.choice(base_docs), rng.randrange(4)))
        for _ in range(150)
    ] + [None, ""]
    shingle_sets = [shingles(text, 5) for text in texts]
    expected = [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in find_similar_pairs(shingle_sets, 0.8)
        if shingle_sets.index(shingle_sets[i]) == i
        and shingle_sets.index(shingle_sets[j]) in (i, j)
    ]
    assert (
        sorted(similar_pairs(create_documents_df(spark, texts), part_load=1).collect())
        == expected
    )


def test_similarity_threshold_is_inclusive_across_set_sizes(spark, no_broadcasts):
    texts = []
    for size in range(10, 400, 10):
        for n_removed in (size // 10, size // 10 + 1):
            words = [f"{size}-{n_removed}-{position}" for position in range(size)]
            texts += [" ".join(words), " ".join(words[n_removed:])]
    rows = (
        near_duplicate_groups(create_documents_df(spark, texts), 1, 0.9)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id - row.component_id for row in rows] == [0, 1, 0, 0] * (
        len(texts) // 4
    )


def test_deduplication_keeps_one_row_per_group(spark):
    texts = [
        "a b c",
        "A  b c",
        "a b c",
        "a b c",
        "x y",
        "x y",
        None,
        None,
        "p q",
        "r s",
        "p q",
        "r s",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [2, 3, 2, None, 4, 4, 5, 6, 7, 8, 9, 9])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        2,
        4,
        5,
        6,
        7,
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    ids, texts = zip(
        *((doc["doc_id"], doc["text"]) for doc in sample_rows("documents"))
    )
    expected = brute_force_clusters(ids, texts, 3, 0.9)
    assert sorted(similar_documents(spark, sample_dir).collect()) == expected
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
