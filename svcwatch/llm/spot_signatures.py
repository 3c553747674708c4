"""Document fingerprints from spots: chains of content words that follow common words.

Common words occur all over running text but hardly in boilerplate. Each one
anchors a spot signature, made of itself and the content words after it. The
set of a text's signatures is its fingerprint, and two texts are as alike as
the Jaccard similarity of their sets.

In Latin script, common words are those of a list. In others that set spaces,
they are the words of up to three letters, as the words used most are short.
Where a script sets none, each stretch between spaces or punctuation is an
anchor and content too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from svcwatch.llm.arrays import lower_ascii, mix, offsets_of, slices, span_keys, text_bytes, word_spans
from svcwatch.llm.quality_rules import STOP_WORDS

CHAIN = 2
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[c for c in range(128) if not chr(c).isalnum()]] = True
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def _anchors() -> np.ndarray:
    words = [w.encode() for w in dict.fromkeys(STOP_WORDS)]
    offsets = offsets_of(np.array([len(w) for w in words]))
    return np.sort(span_keys(np.frombuffer(b"".join(words), np.uint8), offsets[:-1], offsets[1:]))


ANCHORS = _anchors()
SHORT = 3
# First bytes, in UTF-8, of letters of scripts after Latin and of those that set no spaces (kana and Chinese characters).
_OTHER_SCRIPT = 0xCD
_NO_SPACES = (0xE3, 0xE9)


def _common_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are common ones, and which are stretches of a script without spaces."""
    listed = ANCHORS[np.minimum(np.searchsorted(ANCHORS, keys), len(ANCHORS) - 1)] == keys
    first = data[starts]
    unspaced = (first >= _NO_SPACES[0]) & (first <= _NO_SPACES[1])
    letters_before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    short = letters_before[ends] - letters_before[starts] <= SHORT
    return listed | ((first >= _OTHER_SCRIPT) & (first < 0xF0) & short & ~unspaced), unspaced


def signature_sets(data: np.ndarray, offsets: np.ndarray, chain: int = CHAIN) -> tuple[np.ndarray, np.ndarray]:
    """Each row's signatures as sorted distinct 32-bit numbers end to end, and the offsets of the rows.

    The start of a text is an anchor too, so short texts have a signature. A
    text of common words alone takes them as content. A text without letters
    and digits has one signature, its own key; an empty one has none.
    """
    n_rows = len(offsets) - 1
    plain = lower_ascii(data)
    letters = np.where(_PUNCTUATION[plain], np.uint8(32), plain)
    starts, ends, counts = word_spans(letters, offsets)
    keys = span_keys(letters, starts, ends)
    rows = np.repeat(np.arange(n_rows), counts)
    common, unspaced = _common_words(letters, starts, ends, keys)
    common &= (np.bincount(rows[~common], minlength=n_rows) > 0)[rows]
    content = np.flatnonzero(~common)
    content_before = np.concatenate(([0], np.cumsum(~common)))
    at = np.flatnonzero(common | unspaced)
    begun = np.flatnonzero(counts)
    spot_rows = np.concatenate((rows[at], begun))
    following = np.concatenate((content_before[at + 1], content_before[offsets_of(counts)[begun]]))
    spots = np.concatenate((keys[at], np.zeros(len(begun), np.uint64)))
    content_rows = np.concatenate((rows[content], np.full(chain, -1)))
    content_keys = np.concatenate((keys[content], np.zeros(chain, np.uint64)))
    filled = content_rows[following] == spot_rows
    for k in range(chain):
        spots = mix(spots) + np.where(content_rows[following + k] == spot_rows, content_keys[following + k], np.uint64(k))
    bare = np.flatnonzero((counts == 0) & (np.diff(offsets) > 0))
    spots = np.concatenate((mix(spots[filled]), span_keys(data, offsets[bare], offsets[bare + 1])))
    spot_rows = np.concatenate((spot_rows[filled], bare))
    both = np.unique((spot_rows.astype(np.uint64) << np.uint64(32)) | (spots >> np.uint64(32)))
    return both.astype(np.uint32), offsets_of(np.bincount((both >> np.uint64(32)).astype(np.int64), minlength=n_rows))


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Jaccard similarity of the sets of each row of ``a`` and ``b``; 1 where both are empty."""
    (x, x_at), (y, y_at) = a, b
    nx, ny = np.diff(x_at), np.diff(y_at)
    row = np.arange(len(nx), dtype=np.uint64) << np.uint64(32)
    left, right = np.repeat(row, nx) | x, np.repeat(row, ny) | y
    at = np.minimum(np.searchsorted(right, left), max(len(right) - 1, 0))
    same = (right[at] == left) if len(right) else np.zeros(len(left), bool)
    common = np.bincount((left[same] >> np.uint64(32)).astype(np.int64), minlength=len(nx))
    union = nx + ny - common
    return np.where(union > 0, common / np.maximum(union, 1), 1.0)


def fingerprint_text(sets: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """The sets as text, eight hexadecimal digits for each signature in ascending order."""
    raw = sets[0].astype(">u4").view(np.uint8)
    digits = np.empty(2 * len(raw), np.uint8)
    digits[0::2], digits[1::2] = _DIGITS[raw >> 4], _DIGITS[raw & 15]
    return pa.LargeStringArray.from_buffers(len(sets[1]) - 1, pa.py_buffer(8 * sets[1]), pa.py_buffer(digits)).cast(pa.string())


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and its text's ``fingerprint``; other columns are ignored, repeated rows stay and null texts are empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], fingerprint_text(signature_sets(*text_bytes(batch["text"])))], ["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, "doc_id long, fingerprint string")


def similar_documents(fingerprints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct fingerprints at least ``threshold`` alike: ``first_id``, ``second_id``, ``likeness``.

    Equal fingerprints are one, under their smallest id. Sets are partitioned
    by length, into bands so wide that a match is in the same or the next
    one. A pair that reaches the threshold shares one of the first signatures
    of both sets in ascending order, so only those are looked up; lengths
    that can't match are dropped before the sets are compared.
    """
    size = F.length("fingerprint") / 8
    one = fingerprints.where(F.length("fingerprint") > 0).groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    one = one.select("id", F.regexp_extract_all("fingerprint", F.lit("(.{8})"), 1).alias("spots"), size.cast("int").alias("n"))
    band = F.floor(-F.log(F.col("n")) / F.log(F.lit(threshold))).cast("int")
    heads = one.withColumn("spot", F.explode(F.slice("spots", 1, (F.col("n") - F.ceil(F.lit(threshold) * F.col("n") - 1e-9) + 1).cast("int"))))
    left = heads.select(F.col("id").alias("first_id"), "spot", F.col("n").alias("m"), band.alias("band"))
    right = heads.select(F.col("id").alias("second_id"), "spot", "n", F.explode(F.array(band, band - 1, band + 1)).alias("band"))
    close = (F.col("m") >= threshold * F.col("n") - 1e-9) & (F.col("n") >= threshold * F.col("m") - 1e-9)
    pairs = left.join(right, ["spot", "band"]).where((F.col("first_id") < F.col("second_id")) & close).select("first_id", "second_id").distinct()
    a = one.select(F.col("id").alias("first_id"), F.col("spots").alias("a"))
    b = one.select(F.col("id").alias("second_id"), F.col("spots").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    alike = common / (F.size("a") + F.size("b") - common)
    return pairs.join(a, "first_id").join(b, "second_id").select("first_id", "second_id", alike.alias("likeness")).where(F.col("likeness") >= threshold - 1e-12)


def compare_texts(rows: DataFrame, others: Sequence[str], text: str = "text") -> DataFrame:
    """Fingerprint ``text`` and each column of ``others``, and measure how alike they are.

    Adds ``fingerprint``, and ``fingerprint_<other>`` and ``likeness_<other>``
    for each other column; the texts themselves are dropped. Null texts are
    empty, and two empty ones are wholly alike. Rows are judged where they lie.
    """
    kept = [f for f in rows.schema if f.name not in (text, *others)]
    made = ["fingerprint", *(f"{kind}_{o}" for o in others for kind in ("fingerprint", "likeness"))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 2_000_000):
            own = signature_sets(*text_bytes(batch[text]))
            columns = [fingerprint_text(own)]
            for other in others:
                sets = signature_sets(*text_bytes(batch[other]))
                columns += [fingerprint_text(sets), pa.array(likeness(own, sets))]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *columns], [*(f.name for f in kept), *made])

    added = [StructField(name, DoubleType() if name.startswith("likeness_") else StringType()) for name in made]
    return rows.mapInArrow(run, StructType([*kept, *added]))
