"""Near duplicates of the forest against a comparison of all pairs."""

from __future__ import annotations

import pytest

from svcwatch.llm.minhash_forest import near_duplicates, near_duplicates_job
from tests.llm.test_shingle_join import brute, near_copies
from tests.llm.texts import prose, rows


def compared(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


@pytest.mark.parametrize("region_size,cluster_size,edits", [(1024, 4096, 9), (12, 20, 2)])
def test_components_match_all_pairs(spark, region_size, cluster_size, edits):
    """Also with regions and clusters that are too large, where all texts of a group match."""
    docs = rows(25) + [(1000 + i, t) for i, t in enumerate([*near_copies(1, 60, edits), *near_copies(2, 60, min(edits, 5)), *near_copies(3, 8, 2)])]
    long = prose(77, 3000)  # its copies differ so little that many share a whole signature
    docs += [(3000 + i, f"{long} tail{i}") for i in range(40)]
    docs += [(2000 + i, t) for i, t in enumerate(["A b", "a B", "a b c", "a b c d", "A B C d", "a"])]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), region_size=region_size, cluster_size=cluster_size)
    assert compared(found) == brute(docs, 3)
    assert found.where("kept != (doc_id = component_id)").count() == 0


def test_all_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert compared(near_duplicates_job(spark, sf001)) == brute(docs, 3)


def test_odd_rows(spark):
    odd = [(None, "x y", 1), (None, None, 2), (4, "x y", 3), (4, "x y", None), (5, "", 3), (6, " \n", 3), (None, "alone", 1)]
    df = spark.createDataFrame(odd, "doc_id long, text string, digest int")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in near_duplicates(df).collect())
    assert got == [(0, 0, 0, True), (0, 1, 0, True), (0, 1, 4, False), (4, 1, 4, True), (4, 1, 4, True), (5, 0, 5, True), (6, 0, 6, True)]
    assert near_duplicates(df.limit(0)).count() == 0
