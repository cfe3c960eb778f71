"""SimHash near duplicates against brute force."""

import numpy as np
import pytest
import xxhash

from villaledger.llm.bktree import Forest, spanning_links
from villaledger.llm.components import connected_components
from villaledger.llm.simhash import fingerprint, fingerprint_links, near_duplicates, without_near_duplicates

DOCS = "doc_id long, text string"


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def close_pairs(prints, radius):
    return [(a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= radius]


def near_prints(count, seed=0, flips=4):
    """Random fingerprints, half of them a few bits from another one."""
    rng = np.random.default_rng(seed)
    base = [int(x) for x in rng.integers(0, 1 << 63, count // 8, dtype=np.uint64)]
    out = set(base)
    while len(out) < count:
        x = base[rng.integers(len(base))]
        for bit in rng.integers(0, 64, rng.integers(1, flips + 1)):
            x ^= 1 << int(bit)
        out.add(x)
    return sorted(out)


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_forest_finds_exactly_the_pairs_within_the_radius():
    prints = near_prints(400)
    tree = np.arange(400) % 3
    forest = Forest(tree, np.array(prints, np.uint64))
    found = {(int(a), int(b)) for q, p in forest.near(np.arange(400), 3) for a, b in zip(q, p)}
    assert found == {(i, j) for i in range(400) for j in range(400)
                     if tree[i] == tree[j] and (prints[i] ^ prints[j]).bit_count() <= 3}


def test_spanning_links_keep_groups_and_are_few():
    prints = near_prints(600, seed=1)
    a, b = spanning_links(np.zeros(600, int), np.array(prints, np.uint64), 3)
    assert len(a) < 600
    assert groups(prints, zip(a.tolist(), b.tolist())) == groups(prints, close_pairs(prints, 3))


@pytest.mark.parametrize("tree_size", [50_000, 8])
def test_links_connect_all_within_the_radius(spark, tree_size):
    prints = near_prints(500, seed=2)
    df = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in fingerprint_links(df, 3, tree_size).collect()]
    assert groups(prints, links) == groups(prints, close_pairs(prints, 3))


def test_components_of_chains_hubs_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (None, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "A b  C\td\n\na b c D ä\u00a0x"
    words = "a b c d a b c d ä\u00a0x".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert fingerprint(text, 3) == want
    assert fingerprint(" Two WORDS ", 3) == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
    long = " ".join(map(str, range(70_000)))
    assert fingerprint(long, 3) != 0


def test_odd_rows(spark):
    rows = [(5, "one two three four"), (3, "one  TWO three four"), (3, "one two three four"), (None, "one two three four"),
            (9, None), (8, ""), (8, ""), (None, "alone here"), (2, "something else entirely")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", component_id string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicates(docs).collect())
    assert got == sorted([("5", "3"), ("3", "3"), ("3", "3"), ("None", "3"), ("9", "8"), ("8", "8"), ("8", "8"),
                          ("None", "None"), ("2", "2")])
    kept = sorted((str(r.doc_id), r.component_id) for r in without_near_duplicates(docs).collect())
    assert kept == [("2", "x"), ("3", "x"), ("8", "x"), ("None", "x")]
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
