"""Fingerprints: likeness by hand, and pairs against a comparison of all with all."""

from svcwatch.llm.spot_signatures import compare_texts, fingerprint_documents, similar_documents
from tests.llm.texts import rows


def test_likeness_of_texts_and_edits(spark):
    texts = [t for _, t in rows()]
    df = spark.createDataFrame([(i, t, (t or "")[: len(t or "") * 3 // 4] + " new end", texts[i - 1]) for i, t in enumerate(texts)], "doc_id long, text string, edited string, other string")
    plain = {r.doc_id: r.fingerprint for r in fingerprint_documents(df).collect()}
    for r in compare_texts(df, ["edited", "other"]).collect():
        assert r.fingerprint == plain[r.doc_id] and r.fingerprint_other == plain[(r.doc_id - 1) % len(texts)]
        assert bool(r.fingerprint) == bool(texts[r.doc_id])
        for other, alike in ((r.fingerprint_edited, r.likeness_edited), (r.fingerprint_other, r.likeness_other)):
            a, b = ({x[j : j + 8] for j in range(0, len(x), 8)} for x in (r.fingerprint, other))
            assert abs(alike - (len(a & b) / len(a | b) if a | b else 1)) < 1e-12
    assert compare_texts(df.limit(0), ["edited"]).count() == 0


def test_pairs_match_all_with_all(spark):
    prints = fingerprint_documents(spark.createDataFrame(rows(), "doc_id long, text string"))
    ids = {}
    for r in prints.orderBy("doc_id").collect():
        if r.fingerprint:
            ids.setdefault(r.fingerprint, r.doc_id)
    sets = {i: {f[j : j + 8] for j in range(0, len(f), 8)} for f, i in ids.items()}
    want = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert want and {(r.first_id, r.second_id) for r in similar_documents(prints).collect()} == want


def test_texts_of_other_scripts_are_told_apart(spark):
    # Made-up sentences: the second text only starts like the first, the third is the first with another last word.
    russian = "Старый мост стоит на реке и ведёт в город, где по утрам шумит рынок, а за ним не видно ни домов, ни садов"
    other = "Старый мост давно закрыт, и мы идём по берегу к станции, но поезд до моря уже не ходит из-за дождей"
    chinese = "河上有一座桥 桥很旧 人们每天走过 市场在对岸 早上很热闹 晚上很安静"
    texts = [(1, russian, other, russian[:-5] + "полей"), (2, chinese, "河上有一座桥 桥很旧 没有人走 车站已经关闭 火车不来", chinese[:-5] + "很冷")]
    df = spark.createDataFrame(texts, "doc_id long, text string, other string, edited string")
    first, second = compare_texts(df, ["other", "edited"]).orderBy("doc_id").collect()
    assert first.likeness_other < 0.3 and first.likeness_edited > 0.5
    # Six stretches make six signatures, five make five. Only that of the start is shared; the last stretch is part of two.
    assert (second.likeness_other, second.likeness_edited) == (1 / 10, 4 / 8)
