"""Stored token ids against the tokenizer over whole texts, and packing as a round trip."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from svcwatch.llm.arrays import offsets_of
from svcwatch.llm.token_store import pack, read_tokens, unpack, write_tokens
from tests.llm.texts import rows

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_packing_is_reversible():
    rng = np.random.default_rng(5)
    for top in (1, 2, 9, 60_000, 1 << 31, 1 << 63):
        lengths = rng.integers(0, 90, 40)
        ids = rng.integers(0, top, lengths.sum(), dtype=np.uint64)
        words, first, escapes = pack(ids, offsets_of(lengths))
        assert (unpack(words, escapes) == ids).all()
        for a, b, i, j in zip(first, first[1:], offsets_of(lengths), offsets_of(lengths)[1:]):
            assert len(escapes) or (unpack(words[a:b], escapes) == ids[i:j]).all()
    assert len(unpack(*pack(np.zeros(0, np.uint32), np.zeros(3, np.int64))[::2])) == 0


def test_files_hold_the_ids_of_whole_texts(spark, tmp_path):
    docs = rows() + [(1000, "<|endoftext|> it's we'll\n\nx\ny  \n z"), (1001, "a\u0085 b  c 　 d é  è")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(6)
    write_tokens(df, str(tmp_path / "ids"), PATH)
    got = {r.doc_id: r for r in read_tokens(spark, str(tmp_path / "ids")).collect()}
    tokenizer, start = Tokenizer.from_file(PATH), 0
    for i, text in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)


def test_empty_table(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), PATH)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0
