"""Piece ids against the library that the model files are made for, and decoding as a round trip."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from svcwatch.llm.arrays import text_bytes
from svcwatch.llm.piece_transducer import PieceTransducer, UnsupportedModelError, decode_texts, encode_texts
from tests.llm.texts import ODD, rows

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_ids_match_the_library_and_decode_back(spark):
    rng = random.Random(3)
    texts = [t for _, t in rows()] + [" " * n + "a" for n in range(40)] + ["▁", "a▁b ▁▁c"]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for alphabet in ("ab ", "the ing ", "aàé东\n\t ", "0123,.", "()==//  ") for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    model = SentencePieceProcessor(model_file=PATH)
    got = decode_texts(encode_texts(docs, PATH), PATH).collect()
    for r in got:
        assert r.piece_ids == model.encode(texts[r.doc_id] or ""), repr(r.text)
        assert r.decoded == (texts[r.doc_id] or "").replace("▁", " ")


def test_empty_table_and_broken_ids(spark):
    assert encode_texts(spark.createDataFrame([], "text string"), PATH).count() == 0
    ids = spark.createDataFrame([([3 + 0xC3],), (None,), ([1, 2],)], "piece_ids array<int>")
    assert [r.decoded for r in decode_texts(ids, PATH).collect()] == ["�", "", ""]


def model_file(folder, kind="UNIGRAM", **changes):
    """A small model made up for the test, with pieces of overlapping parts and byte fallback."""
    spec = ModelProto()
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256))]
    words = "▁ a b c ab bc abc ▁a ▁ab ca cab ▁▁ é . 東 ▁東"
    pieces += [(p, -2.0 - i * 0.6180339887 % 3, 1) for i, p in enumerate(words.split(" "))]
    for piece, score, type_ in pieces:
        spec.pieces.add(piece=piece, score=score, type=type_)
    spec.trainer_spec.model_type = getattr(spec.trainer_spec, kind)
    spec.trainer_spec.byte_fallback = True
    spec.normalizer_spec.remove_extra_whitespaces = False
    for name, value in changes.items():
        setattr(spec.normalizer_spec if hasattr(spec.normalizer_spec, name) else spec.trainer_spec, name, value)
    path = folder / "made-up.model"
    path.write_bytes(spec.SerializeToString())
    return str(path)


def test_unigram_ids_equal_the_librarys(tmp_path):
    path = model_file(tmp_path)
    rng = random.Random(2)
    texts = ["".join(rng.choice("aabbcc é.東x😀") for _ in range(rng.randrange(25))) for _ in range(3000)] + ODD[1:]
    library, machine = SentencePieceProcessor(model_file=path), PieceTransducer(path)
    ids, offsets = machine.encode(*text_bytes(pa.array(texts)))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == library.encode(texts)
    assert machine.decode(ids, offsets).to_pylist() == texts


@pytest.mark.parametrize(
    "changes,reason",
    [({"kind": "WORD"}, "neither"), ({"remove_extra_whitespaces": True}, "repeated spaces"), ({"treat_whitespace_as_suffix": True}, "end of words"), ({"add_dummy_prefix": False}, "start texts")],
)
def test_other_models_are_refused_with_the_reason(tmp_path, changes, reason):
    with pytest.raises(UnsupportedModelError, match=reason):
        PieceTransducer(model_file(tmp_path, **changes))
