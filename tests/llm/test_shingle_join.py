"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from svcwatch.llm import blocks, shingle_join
from svcwatch.llm.components import components
from svcwatch.llm.shingle_join import connect_sets, link_documents_job, shingle_components
from tests.llm.texts import prose, rows


def brute(docs, length=4):
    """{id: (set size, smallest connected id)} from all pairs of sets of ``length`` words."""
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + length]) for k in range(len(words) - length + 1)} if len(words) >= length else {tuple(words)} - {()}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * min(len(sets[a]), len(sets[b])) >= 85 * max(len(sets[a]), len(sets[b])):
                common = len(sets[a] & sets[b])
                if 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((top(a), top(b)))
                    root[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def near_copies(seed, n, edits):
    """Copies of one text with ``edits`` words replaced, so that some pairs match and others just fail to."""
    rng = random.Random(seed)
    words = prose(seed, 200).split()
    for _ in range(n):
        copy = list(words)
        for _ in range(rng.randrange(edits)):
            copy[rng.randrange(len(copy))] = f"w{rng.randrange(10**6)}"
        yield " ".join(copy)


@pytest.mark.parametrize("cluster_size", [4096, 7])
def test_components_match_all_pairs(spark, monkeypatch, cluster_size):
    monkeypatch.setattr(blocks.in_blocks, "__defaults__", ("text", 20_000))
    docs = rows(25) + [(1000 + i, t) for i, t in enumerate([*near_copies(1, 60, 9), *near_copies(2, 60, 5), *near_copies(3, 8, 2)])]
    docs += [(2000 + i, t) for i, t in enumerate(["A b", "a B", "a b c", "a b c d", "A B C D e", "a b c d e", "a"])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_components(df, cluster_size=cluster_size).collect()}
    assert got == brute(docs)


def test_links_within_a_cluster():
    rng = np.random.default_rng(8)
    for _ in range(20):
        base = rng.integers(0, 1 << 60, (3, 120), dtype=np.uint64)
        sets = [np.unique(np.append(rng.choice(base[i % 3], 120 - i % 17, replace=False), rng.integers(0, 1 << 60, i % 11, dtype=np.uint64))) for i in range(90)]
        want = components_of(len(sets), [(i, j) for i in range(90) for j in range(i) if 100 * (c := len(np.intersect1d(sets[i], sets[j]))) >= 85 * (len(sets[i]) + len(sets[j]) - c)])
        assert list(connect_sets(sets)) == want


def test_long_chains_stay_whole():
    """Sets that each match only the next one, in any order."""
    rng = np.random.default_rng(5)
    for n in (70, 200, 400):
        for _ in range(5):
            line = np.arange(7 * n + 120, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            sets = [np.sort(line[7 * i : 7 * i + 120]) for i in rng.permutation(n)]
            assert not connect_sets(sets).any()


def components_of(n, links):
    label = list(range(n))
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    return label


def test_component_roots(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 3), (20, 21), (21, 22), (5, 5)] + [(i, i + 1) for i in range(100, 160)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in (2, 3, 7, 8, 9)}, 21: 20, 22: 20, **{i: 100 for i in range(101, 161)}}


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "x y"), (None, None), (4, "x y"), (4, "x y"), (5, "")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in shingle_components(df).collect() if r.doc_id or r.n_shingles) == [(0, 1, 4), (4, 1, 4), (4, 1, 4), (5, 0, 5)]
    assert shingle_components(df.limit(0)).count() == 0


def test_all_documents(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents_job(spark, sf0001).collect()} == brute(docs)


def test_pages_of_one_template_are_never_compared(spark, monkeypatch):
    """Most words in common, but no match: the cluster falls apart, but for two true copies."""
    pages = [(i, " ".join([f"t{k}" for k in range(70)] + [f"own{i}x{k}" for k in range(30)])) for i in range(300)]
    pages += [(1000, pages[7][1] + " more")]
    compared = []
    link = shingle_join.link_clusters
    monkeypatch.setattr(shingle_join, "link_clusters", lambda rows, percent: compared.append(rows.count()) or link(rows, percent))
    found = shingle_components(spark.createDataFrame(pages, "doc_id long, text string"), cluster_size=50).where("doc_id != component_id").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(1000, 7)] and compared == [2]
