"""The pipeline over made-up documents: what must go goes, and the rest stays."""

import pytest

import corpus_pipeline
from tests.llm.texts import prose


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    passage = " ".join(f"passage{i}" for i in range(60))
    docs = [(i, prose(i, 90), "en", f"s{i % 3}", 0) for i in range(300)]
    docs += [(1000 + i, prose(i, 90) + " tail", "en", "s0", 0) for i in range(20)]
    docs += [(2000 + i, prose(5000 + i, 60) + passage, None, None, None) for i in range(10)]
    docs += [(3000 + i, prose(6000 + i, 60) + " grubbl and grubbl", "en", "s1", 0) for i in range(150)]  # an invented insult
    docs += [(4000, None, None, None, None), (4001, "", "en", "s2", 0)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i >= 3000)) for i in (*range(300), *range(3000, 3120))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    ids = {r.doc_id for r in clean.collect()}
    assert ids == {r.doc_id for r in docs.collect() if not 3000 <= r.doc_id < 4000}
    one = corpus_pipeline.keep_one_of_each_group(spark, clean, folder)
    assert {r.doc_id for r in one.collect()} == {i for i in ids if not 1000 <= i < 2000}
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, one, folder).collect()}
    assert "passage30" in cut[2000].text and not any("passage30" in cut[2000 + i].text for i in range(1, 10))
    assert all(r.n_chars == len(r.text) for r in cut.values())
    assert corpus_pipeline.mix_by_source(spark, one, folder).columns == docs.columns


def test_run(spark, folder):
    got = corpus_pipeline.run(spark, folder).collect()
    assert got and all(r.n_pieces == len(r.piece_ids) for r in got) and not any(3000 <= r.doc_id < 4000 for r in got)
