"""Tests that the Jaccard join matches an all-pairs comparison regardless of tuning options."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyboard.llm.components import connected_components
from tallyboard.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similarity_join,
)
from tallyboard.llm.prefix_signatures import PrefixScheme
from tests.helpers import as_dict, make_df, rows
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    make_prose,
)


def make_near_duplicates(seed, length, count):
    """Generate texts by editing a few words of earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [make_prose(seed, length=length).split()]
    for _ in range(count):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "xyz", k=rng.randint(0, 1)
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


TEXTS = [
    text
    for size in (2, 9, 33, 66, 130)
    for text in make_near_duplicates(size, size, 40)
]
DOCUMENT_ROWS = [
    *EDGE_CASE_ROWS,
    *((n * 7919 % 1009, text, None) for n, text in enumerate(TEXTS)),
]


def assert_finds_all_groups(spark, shingle_size, threshold, **options):
    groups = find_near_duplicate_groups(
        make_documents_df(spark, DOCUMENT_ROWS), shingle_size, threshold, **options
    )
    actual = {
        doc_id: row[1:]
        for doc_id, row in collect_by_doc_id(groups, DOCUMENT_ROWS).items()
    }
    texts = {doc_id: text for doc_id, text, _ in DOCUMENT_ROWS if doc_id is not None}
    assert actual.pop(None)[1] is None
    assert actual == brute_force.jaccard_groups(texts, shingle_size, threshold)


def test_groups_match_brute_force(spark, as_if_large):
    assert_finds_all_groups(spark, 5, 0.8)


def test_groups_match_brute_force_with_combination_signatures_and_many_tiles(
    spark, small_blocks
):
    assert_finds_all_groups(spark, 3, 0.9, class_bounds=(2, 10), tile_shingles=600)


def test_similarity_join_returns_all_edges_between_distinct_sets(spark):
    doc_rows = [(doc_id, text, None) for doc_id, text in enumerate(TEXTS)]
    members, edges = similarity_join(
        make_documents_df(spark, doc_rows), 3, 0.9, tile_shingles=2000
    )
    sets = [brute_force.shingles(text, 3) for text in TEXTS]
    representatives = {
        doc_id: sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    }
    assert as_dict(members) == representatives
    assert as_dict(edges) == {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(set(representatives.values())), 2)
        if sets[a] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b])
    }


@pytest.mark.parametrize("threshold", ["1", "0.9", "0.8", "0.5"])
@pytest.mark.parametrize("class_bounds", [(), (1,), (3, 12), (1, 1, 1)])
def test_similar_sets_always_share_a_signature(threshold, class_bounds):
    rng = random.Random(1)
    scheme = PrefixScheme(Fraction(threshold), class_bounds)
    sets = [brute_force.shingles(text, 2) for text in TEXTS]
    hashes = {
        shingle: rng.getrandbits(64) for shingle in sorted(frozenset().union(*sets))
    }
    frequency = Counter(hashes[shingle] for shingles in sets for shingle in shingles)

    def compute_signatures(shingles):
        tokens = sorted(map(hashes.get, shingles))
        counts = np.array([frequency[token] for token in tokens])
        return set(scheme.signatures(np.array(tokens, np.uint64), counts))

    for (left, left_sigs), (right, right_sigs) in combinations(
        zip(sets, map(compute_signatures, sets)), 2
    ):
        if left and len(left & right) >= scheme.threshold * len(left | right):
            assert left_sigs & right_sigs


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    texts = {
        3: "a b c d e f g h i",
        1: "A B C D E F G H",
        2: "a b c d e f",
        4: "",
        5: "",
        6: None,
    }
    doc_rows = [(doc_id, text, None) for doc_id, text in texts.items()]
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, [*doc_rows, doc_rows[1]])
    )
    assert rows(deduplicated) == rows(make_documents_df(spark, doc_rows[1:]))


def test_connected_components_of_path_and_star_graphs(spark, folder):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (500, 100),
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = as_dict(
        connected_components(make_df(spark, "a bigint, b bigint", edges), folder)
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
