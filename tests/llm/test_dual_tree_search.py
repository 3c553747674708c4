"""Ranked search against SQL over whole tables, and against scores computed one by one."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from svcwatch.llm import dual_tree_search as search

ROW = "doc_id long, text string, rank string, score int"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_tables_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    want = sorted(con.execute(search.REFERENCE_SQL).fetchall())
    got = sorted(tuple(r) for r in search.search_benchmark_job(spark, root).collect())
    assert len(got) > 500 and got == want


def test_pruning_loses_nothing():
    rng = np.random.default_rng(5)
    n_items, n_docs, width = 150, 9000, 60
    weights = rng.integers(0, 9000, (n_items, width)) * (rng.random((n_items, width)) < 0.1)
    dense = rng.integers(1, 1000, (n_docs, width)) * (rng.random((n_docs, width)) < 0.05)
    dense[100:2000] = dense[100]  # copies tie
    ids = rng.permutation(n_docs)
    tree = search.ItemTree(weights.astype(float), np.zeros(n_items), 20)
    for a in range(0, n_docs, 2500):
        part = dense[a : a + 2500]
        rows, terms = np.nonzero(part)
        tree.search(ids[a : a + 2500], terms, part[rows, terms].astype(float), np.searchsorted(rows, np.arange(len(part) + 1)))
    got = sorted(zip(*(x.tolist() for x in tree.found())))
    scores = weights @ dense.T
    want = [(i, int(ids[d]), int(scores[i, d])) for i in range(n_items) for d in np.lexsort((ids, -scores[i]))[:20] if scores[i, d] > 0]
    assert got == sorted(want)


def test_odd_rows_and_packs(spark):
    docs = spark.createDataFrame([(1, "Red fox", "a", 1), (2, "red fox", None, 1), (2, "red fox", None, 1), (3, None, "b", 2), (4, "", "b", 2), (None, "red", "b", 2), (5, "blue-Ünder_9", "b", 2)], ROW)
    items = spark.createDataFrame([(1, "RED fox"), (1, "RED fox"), (2, None), (3, ""), (4, "ünder"), (5, "Ünder 9 9"), (None, "fox")], "item_id long, text string")
    for pack_bytes in (10**6, 5):
        rows = sorted(search.search_documents(docs, items, 3, pack_bytes).collect(), key=lambda r: (r.item_id or 0, r.rank))
        assert [(r.item_id, r.rank, r.doc_id) for r in rows] == [(None, 1, 1), (None, 2, 2), (None, 3, 2), (1, 1, 1), (1, 2, 2), (1, 3, 2), (5, 1, 5)]
    assert search.search_documents(docs.limit(0), items).count() == 0
    assert search.search_documents(docs, items.limit(0)).count() == 0
