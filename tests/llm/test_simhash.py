"""Test SimHash fingerprints, the Gray-order index and connected components against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from morrowatt.llm.components import connected_components
from morrowatt.llm.simhash import (
    GrayTree,
    IndexLayout,
    fingerprints,
    group_fingerprints,
    find_near_duplicates,
)
from tests.builders import create_df, rows
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, generate_text


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


def flip_random_bits(rng, bits, count):
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "ÉCOLE École",
        generate_text(1, 300),
        generate_text(2, 40_000),
    ]
    expected = [
        (doc_id, to_signed_int64(reference_simhash(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert rows(fingerprints(corpus(spark, enumerate(texts)))) == expected


@pytest.mark.parametrize(
    ("max_distance", "page_size"), [(4, 2048), (4, 16), (0, 16), (7, 50)]
)
def test_fingerprint_groups_match_all_pairs_comparison(spark, max_distance, page_size):
    rng = random.Random(page_size)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    hashes = [
        flip_random_bits(rng, rng.choice(centres), rng.randint(0, 6))
        for _ in range(500)
    ]
    hashes += [flip_random_bits(rng, centres[5], rng.randint(0, 7)) for _ in range(400)]
    for _ in range(40):
        hashes.append(flip_random_bits(rng, hashes[-1], max_distance))
    hash_by_id = dict(zip(rng.sample(range(-100, 10**6), len(hashes)), hashes))
    edges = [
        (a, b)
        for a in hash_by_id
        for b in hash_by_id
        if a < b and (hash_by_id[a] ^ hash_by_id[b]).bit_count() <= max_distance
    ]
    fingerprints_df = create_df(
        spark,
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in hash_by_id.items()],
        "doc_id long, fingerprint long",
    )
    result = group_fingerprints(fingerprints_df, max_distance, page_size)
    assert rows(result, "doc_id", "component_id") == reference_connected_components(
        hash_by_id, edges
    )


@pytest.mark.parametrize(
    ("n_fingerprints", "n_tables"),
    [(10**5, 5), (10**8, 15), (10**10, 35), (10**12, 70)],
)
def test_near_duplicate_fingerprints_share_a_key_in_every_layout(
    spark, n_fingerprints, n_tables
):
    rng = random.Random(0)
    layout = IndexLayout.for_size(n_fingerprints, 4)
    pairs = [
        (to_signed_int64(bits), to_signed_int64(flip_random_bits(rng, bits, 4)))
        for bits in (rng.getrandbits(64) for _ in range(200))
    ]
    codes_df = create_df(spark, pairs, "a long, b long").select(
        *(F.array(*layout.codes(F.col(c))).alias(c) for c in "ab")
    )
    for left, right in rows(codes_df):
        differences = [(a ^ b) % 2**64 for a, b in zip(left, right)]
        assert [bits.bit_count() for bits in differences] == [4] * n_tables
        assert min(differences) >> (64 - layout.key_bits) == 0


def test_gray_tree_stores_each_bit_once_per_root_to_leaf_path():
    codes = np.arange(64, dtype=np.uint64)
    tree = GrayTree(codes ^ (codes >> np.uint64(1)))
    assert [np.bitwise_count(masks).tolist() for masks, _ in tree.levels] == [
        [58],
        [2] * 4,
        [2] * 16,
        [2] * 64,
    ]


def test_groups_near_duplicates_and_empty_texts_but_not_distinct_texts(spark):
    text = generate_text(1, 2000)
    records = [
        (5, text),
        (3, text.replace("k", "K")),
        (9, f"{text} more"),
        (9, f"{text} more"),
        (None, text),
    ]
    records += [(1, generate_text(2, 2000)), (7, None), (8, ""), (6, " \n")]
    expected = [(1, 1), (3, 3), (5, 3), (6, 6), (7, 6), (8, 6), (9, 3)]
    assert (
        rows(find_near_duplicates(corpus(spark, records)), "doc_id", "component_id")
        == expected
    )
    assert rows(find_near_duplicates(corpus(spark, []))) == []


def test_connected_components_of_chain_and_star_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((n, n + 1) for n in range(300, 400)),
        *((999, n) for n in range(500, 600)),
    ]
    edges += [rng.sample(range(1000, 1300), 2) for _ in range(200)]
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, target long"
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows(connected_components(edges_df)) == [
        (node, root) for node, root in expected if node != root
    ]
