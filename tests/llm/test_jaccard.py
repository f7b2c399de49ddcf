"""Test the Jaccard join and connected components against brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from cohortwatch.llm.components import connected_components
from cohortwatch.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    make_documents,
    reference_connected_components,
    reference_shingles,
    words,
)


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return edited


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    cluster_base = words(rng, 120)
    shared_prefix = words(rng, 60)
    chain = words(rng, 400)
    long_doc = words(rng, 30_000)
    texts = [
        apply_random_edits(rng, cluster_base, rng.randint(0, 5)) for _ in range(90)
    ]
    texts += [chain[start : start + 100] for start in range(0, 300, 6)]
    texts += [shared_prefix + words(rng, rng.choice([1, 4, 9, 40])) for _ in range(40)]
    for original in (words(rng, rng.randint(1, 60)) for _ in range(40)):
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1))
            for _ in range(rng.randint(1, 3))
        ]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 30),
        long_doc[:15_000] + words(rng, 15_000),
    ]
    rng.shuffle(texts)
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (-4, "Few words"),
        (-5, "few\tWORDS"),
        (-6, "É"),
        (-7, "é"),
    ]
    return [(n * 3, " ".join(text)) for n, text in enumerate(texts)] + edge_cases


def brute_force_similar_pairs(rows, join):
    shingle_sets = [
        (doc_id, reference_shingles(text, join.shingle_words)) for doc_id, text in rows
    ]
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and Fraction(
            overlap, union_size := len(left) + len(right) - overlap
        ) >= Fraction(str(join.threshold)):
            yield max(left_id, right_id), min(left_id, right_id), overlap / union_size


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(4, 0.85),
        JaccardJoin(4, 0.85, chunk_bytes=9000, tile_rows=6),
        JaccardJoin(4, 0.85, chunk_bytes=9000, fan_out=5),
        JaccardJoin(2, 0.5, tile_rows=20),
    ],
    ids=["plain", "small tiles", "relayed", "loose"],
)
def test_components_match_brute_force_across_chunk_and_tile_sizes(spark, rows, join):
    component_ids = reference_connected_components(
        dict(rows), [pair[:2] for pair in brute_force_similar_pairs(rows, join)]
    )
    expected = [
        (
            doc_id,
            len(reference_shingles(text, join.shingle_words)),
            component_ids[doc_id],
        )
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        find_similarity_components(make_documents(spark, rows), join)
    ) == to_sorted_tuples(expected)


def test_finds_all_similar_pairs_of_distinct_texts(spark, rows):
    join = JaccardJoin(tile_rows=16)
    pairs = list(brute_force_similar_pairs(rows, join))
    duplicate_ids = {larger_id for larger_id, _, similarity in pairs if similarity == 1}
    expected = [
        pair
        for pair in pairs
        if pair[1] not in duplicate_ids
        and (pair[0] not in duplicate_ids or pair[2] == 1)
    ]
    assert to_sorted_tuples(
        find_similar_pairs(make_documents(spark, rows), join)
    ) == to_sorted_tuples(expected)


def test_dedup_uses_inclusive_threshold_and_handles_edge_case_rows(spark):
    tokens = [f"w{n}" for n in range(20)]
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:17])),
        (3, " ".join(tokens[4:])),
        (None, " ".join(tokens)),
    ]
    rows += [
        (4, None),
        (5, None),
        (6, "left"),
        (6, "left"),
        (8, "left"),
        (8, "right"),
        (7, "right"),
    ]
    documents_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df, JaccardJoin(1, 0.85))
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        documents_df.filter("doc_id IS NULL OR doc_id IN (1, 3, 4, 5, 6)")
    )


def test_empty_corpus_has_no_components(spark):
    assert find_similarity_components(make_documents(spark, [])).collect() == []


def test_chain_and_star_components_resolve_to_min_node_id(spark):
    shuffled_nodes = Random(6).sample(range(100, 160), 60)
    edges = [
        *zip(range(30), range(1, 31)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((999, n) for n in range(500, 560)),
        (-7, -7),
    ]
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
