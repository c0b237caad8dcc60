import random
import re
from collections import Counter

import numpy as np
import xxhash

from opsdeck.llm import simhash
from opsdeck.operators.components import connected_components


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain(codes, distance=2):
    """Root of each distinct code, comparing all pairs."""
    codes, root = sorted(codes), {}
    for c in codes:
        root[c] = c
    for i, a in enumerate(codes):
        for b in codes[i + 1:]:
            if (a ^ b).bit_count() <= distance and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


def check(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    prints = [fingerprint(r.text) for r in rows]
    root, first = plain(set(prints)), {}
    for r, p in zip(rows, prints):
        if r.doc_id is not None:
            first[root[p]] = min(r.doc_id, first.get(root[p], r.doc_id))
    want = Counter((r.doc_id, f"{p:016x}", first.get(root[p])) for r, p in zip(rows, prints))
    got = simhash.near_duplicate_documents(spark, folder).collect()
    assert Counter(map(tuple, got)) == want
    return rows, root


def test_groups_match_all_pairs(spark, sf_small, odd_documents, tables):
    check(spark, sf_small)
    rows, root = check(spark, tables(documents=odd_documents))
    kept = simhash.keep_one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == len(set(root.values())) < len(rows)


def test_index_finds_every_link(spark):
    rng = random.Random(5)
    codes = set()
    for _ in range(60):
        seed, spread = rng.getrandbits(64), rng.sample(range(64), 9)
        for _ in range(60):
            code = seed
            for bit in rng.sample(spread, rng.randint(0, 6)):
                code ^= 1 << bit
            codes.add(code)
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    linked = simhash.near_fingerprints(spark.createDataFrame(signed, "fingerprint long"))
    groups, want = {}, {}
    for node, root in linked.collect():
        groups.setdefault(root, set()).add(node % (1 << 64))
    for node, root in plain(codes).items():
        want.setdefault(root, set()).add(node)
    assert sorted(map(sorted, groups.values())) == sorted(
        sorted(g) for g in want.values() if len(g) > 1)


def test_near_pairs_match_all_pairs():
    rng = np.random.default_rng(3)
    codes = np.unique(rng.integers(0, 1 << 12, 900, dtype=np.uint64))
    found = {(int(i), int(j)) for a, b in simhash.near_pairs(codes, 2) for i, j in zip(a, b)}
    want = {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes))
            if int(codes[i] ^ codes[j]).bit_count() <= 2}
    assert found == want


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 300).selectExpr("id as a", "id - 1 as b")
    roots = connected_components(edges).collect()
    assert len(roots) == 300 and {r.root for r in roots} == {0}
    assert connected_components(edges.limit(0)).count() == 0


def test_empty_table(spark, odd_documents):
    assert simhash.group_documents(odd_documents.limit(0)).count() == 0
    assert simhash.keep_one_per_group(odd_documents.limit(0)).count() == 0
