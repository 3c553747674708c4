"""Source mixing: targets against a direct computation, and how near the taken words come."""

from svcwatch.llm.source_mix import cycled_weights, mix_documents, mix_documents_job, mix_sources, word_count


def expected_targets(sizes, limit=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in names if s not in capped]
        rest = total - sum(limit * sizes[s] for s in capped)
        level = rest / sum(weight[s] for s in free) if free else 0
        over = {s for s in free if level * weight[s] > limit * sizes[s]}
        if not over:
            return {s: limit * sizes[s] if s in capped else level * weight[s] for s in names}
        capped |= over


def test_targets_and_taken_words(spark):
    # One source holds most words, one is tiny, one has no name and one no words.
    rows = [(i, "hot", 50 + i % 9) for i in range(6000)] + [(10_000 + i, "b", 40) for i in range(900)] + [(20_000 + i, "c", 3) for i in range(5)]
    rows += [(30_000 + i, None, 20 + i % 3) for i in range(700)] + [(40_000, "none", 0)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first = mix_sources(sizes, cycled_weights(sizes)).collect()
    again = mix_sources(sizes.repartition(3), cycled_weights(sizes)).collect()
    assert sorted((r.doc_id, r.copies) for r in first) == sorted((r.doc_id, r.copies) for r in again)
    assert len(first) == len(rows)
    total = {}
    for _, s, n in rows:
        total[s] = total.get(s, 0) + n
    want = expected_targets(total)
    for s, target in want.items():
        mine = [r for r in first if r.source == s]
        assert all(abs(r.target - target) < 1e-6 * max(1, target) and r.source_size == total[s] and 0 <= r.copies <= 3 for r in mine)
        assert abs(sum(r.size * r.copies for r in mine) - target) <= 58


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (2, "x y", None), (2, "x y", None), (None, "\tz\n", "b")], "doc_id long, text string, source string")
    assert sorted(r.size for r in mix_documents(docs).collect()) == [0, 0, 1, 2, 2]
    assert mix_documents(docs.limit(0)).count() == 0
    assert mix_documents(docs.limit(2)).count() == 2
    assert docs.select(word_count(docs.text)).count() == 5


def test_all_documents(spark, sf0001):
    got = mix_documents_job(spark, sf0001).collect()
    assert len(got) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    for s in {r.source for r in got}:
        mine = [r for r in got if r.source == s]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= max(r["size"] for r in mine)
