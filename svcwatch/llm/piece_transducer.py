"""SentencePiece encoding and decoding as a weighted finite-state transducer.

Three machines are compiled from a model file: the normaliser (a space becomes
``▁``, a text starts with one), the pieces as arcs from characters to ids, and
byte arcs for characters that no piece has. Composed with an input they give a
lattice of all segmentations, and the ids are those of its shortest path.

In a unigram model each piece has a weight, its negative score, and the path
with the smallest sum is found place by place: the least over the arcs that end
there. In a byte-pair model the right segmentation is the one that merging
leaves, not the one with the best sum. So weights are on pairs of neighbouring
pieces: nothing where merging their joined text gives the same two pieces,
infinity otherwise. Merges within a finished piece never look past its ends, so
exactly one path has a finite weight, and it is the model's.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from svcwatch.llm.arrays import binary_rows, offsets_of, slices, take_rows, text_bytes
from svcwatch.llm.known_words import KnownWords
from svcwatch.sources.tables import read_table

SPACE = "▁"
START = 3  # first characters by which the lengths of arcs are known
RARE = 10.0  # what a character without a piece weighs in a unigram model beyond its heaviest piece
_PAIRS = 200_000  # pairs of pieces that a worker keeps before it starts anew, about 20 MB


class UnsupportedModelError(ValueError):
    """The model file asks for something that these machines don't do."""


def check_model(spec) -> None:
    """Refuse a model whose results would differ, and say why. ``spec`` is its protocol buffer."""
    normal, trainer = spec.normalizer_spec, spec.trainer_spec
    reasons = {
        "is neither a unigram nor a byte-pair model": trainer.model_type not in (trainer.UNIGRAM, trainer.BPE),
        "replaces characters before it looks for pieces": bool(normal.precompiled_charsmap),
        "drops repeated spaces": normal.remove_extra_whitespaces,
        "doesn't start texts with a space": not normal.add_dummy_prefix,
        "doesn't write spaces as ▁": not normal.escape_whitespaces,
        "puts spaces at the end of words": trainer.treat_whitespace_as_suffix,
        "has no bytes for characters without a piece": not trainer.byte_fallback,
        "is a unigram model with pieces defined by its user": trainer.model_type == trainer.UNIGRAM and any(p.type == p.USER_DEFINED for p in spec.pieces),
        "has pieces with a space after other characters": any(SPACE in p.piece[1:] and p.piece.strip(SPACE) for p in spec.pieces if p.type in (p.NORMAL, p.USER_DEFINED)),
    }
    found = [reason for reason, holds in reasons.items() if holds]
    if found:
        raise UnsupportedModelError("the model " + " and ".join(found))


class PieceTransducer:
    """The machines of one model file; see ``transducer``."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = SentencePieceProcessor(model_file=path)
        spec = ModelProto.FromString(model.serialized_model_proto())
        check_model(spec)
        self.path = self.lightest_path if spec.trainer_spec.model_type == spec.trainer_spec.UNIGRAM else self.merged_path
        n = model.get_piece_size()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(n) if model.is_byte(i)}
        self.arcs = {model.id_to_piece(i): i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.scores = {p: model.get_score(i) for p, i in self.arcs.items()}
        self.rare = min(self.scores.values(), default=0.0) - RARE
        lengths: dict[str, set[int]] = {}
        for piece in self.arcs:
            lengths.setdefault(piece[:START], set()).add(len(piece))
        self.lengths = {start: sorted({1, *found, *(n for n in range(2, START) if start[:n] in self.arcs)}, reverse=True) for start, found in lengths.items()}
        begun: dict[str, set[int]] = {}
        for piece in self.arcs:
            begun.setdefault(piece[0], set()).add(len(piece))
        self.begun = {start: sorted(found) for start, found in begun.items()}
        self.n_ids = n
        self.pairs: dict[int, bool] = {}
        self.words = KnownWords()
        outputs = [b""] * n
        for piece, i in self.arcs.items():
            outputs[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            outputs[i] = bytes([byte])
        self.output_at = offsets_of(np.array([len(x) for x in outputs]))
        self.output = np.frombuffer(b"".join(outputs), np.uint8)

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both, best score first, ends in these two pieces."""
        parts, edge = list(left + right), len(left)  # edge: how many parts are left of the border
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            if i == edge - 1:
                return False
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            edge -= i < edge
        return len(parts) == 2

    def lightest_path(self, word: str) -> list[int]:
        """Ids on the path with the best sum of scores, for unigram models; of equal paths the one whose last piece is longest."""
        size = len(word)
        best, arcs = [0.0] + [-np.inf] * size, [(0, 0)] * (size + 1)
        for at in range(size):
            for length in self.begun.get(word[at], (1,)):
                arc = self.arcs.get(word[at : at + length]) if at + length <= size else None
                if arc is not None and best[at] + self.scores[word[at : at + length]] > best[at + length]:
                    best[at + length], arcs[at + length] = best[at] + self.scores[word[at : at + length]], (at, arc)
            if word[at] not in self.arcs and best[at] + self.rare > best[at + 1]:
                best[at + 1], arcs[at + 1] = best[at] + self.rare, (at, self.n_ids + ord(word[at]))
        path: list[int] = []
        while size:
            size, arc = arcs[size]
            path.append(arc)
        return self._with_bytes(path[::-1])

    def _with_bytes(self, path: list[int]) -> list[int]:
        """The path with byte pieces in place of characters without a piece."""
        if max(path, default=0) < self.n_ids:
            return path
        return [i for arc in path for i in ([arc] if arc < self.n_ids else [self.bytes[b] for b in chr(arc - self.n_ids).encode()])]

    def merged_path(self, word: str) -> list[int]:
        """Ids on the one path of finite weight through the lattice of a normalised word.

        The lattice is composed as the search goes: the longest arc first, back
        from places where no arc goes on. A place is reached by one path only, so
        each is left once at most.
        """
        find, pairs, size, n_ids = self.arcs.get, self.pairs, len(word), self.n_ids
        path: list[int] = []  # ids; for characters without a piece, numbers from n_ids on
        starts: list[int] = []
        closed: set[int] = set()
        at = 0
        while at < size:
            start = word[at : at + START]
            for length in self.lengths.get(start) or ((2, 1) if start[:2] in self.arcs else (1,)):
                end = at + length
                if end > size or end in closed:
                    continue
                piece = word[at:end]
                arc = find(piece)
                if arc is None:
                    if length > 1:
                        continue
                    arc = n_ids + ord(piece)
                if path:
                    pair = path[-1] << 32 | arc
                    apart = pairs.get(pair)
                    if apart is None:
                        apart = pairs[pair] = self.stay_apart(word[starts[-1] : at], piece)
                    if not apart:
                        continue
                path.append(arc)
                starts.append(at)
                at = end
                break
            else:
                closed.add(at)
                path.pop()
                at = starts.pop()
        return self._with_bytes(path)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows end to end, and the offsets of the rows.

        No piece runs from another character into a space, so a text is cut
        before each run of spaces and every distinct word is composed once.
        """
        begun = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][begun], 32)
        offsets = offsets + offsets_of(begun)
        cut = data == 32
        cut[1:] &= data[:-1] != 32
        cut[offsets[:-1][begun]] = True
        cuts = np.append(np.flatnonzero(cut), len(data))
        coded = binary_rows(data, cuts).dictionary_encode()
        if len(self.pairs) > _PAIRS:
            self.pairs.clear()
        ids = []
        for word in coded.dictionary.to_pylist():
            found = self.words.ids.get(word)
            if found is None:
                found = self.words.keep(word, array("i", self.path(word.decode().replace(" ", SPACE))).tobytes())
            ids.append(found)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        values = np.frombuffer(b"".join(ids), np.int32)
        out, per_word = take_rows(values, offsets_of(lengths), coded.indices.to_numpy())
        return out, offsets_of(per_word)[np.searchsorted(cuts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of rows of ids. Bytes that aren't UTF-8 become U+FFFD; control ids have no text."""
        data, lengths = take_rows(self.output, self.output_at, ids)
        at = offsets_of(lengths)[offsets]
        spaced = (np.diff(at) > 0) & (data[np.minimum(at[:-1], max(len(data) - 1, 0))] == 32 if len(data) else False)
        data = np.delete(data, at[:-1][spaced])
        rows = binary_rows(data, at - offsets_of(spaced))
        try:
            return rows.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode(errors="replace") for x in rows.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def transducer(path: str) -> PieceTransducer:
    """A worker's machines, which keep the words they know from one task to the next."""
    return PieceTransducer(path)


def encode_texts(docs: DataFrame, model: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add each text's piece ids as an array; null and empty texts have none. A column named like ``ids`` is replaced."""
    kept = docs.drop(ids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = None
        for batch in slices(batches, text):
            machine = machine or transducer(model)
            values, offsets = machine.encode(*text_bytes(batch[text]))
            yield batch.append_column(ids, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)))

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(ids, ArrayType(IntegerType()))]))


def decode_texts(docs: DataFrame, model: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's piece ids; null ids give an empty text. A column named like ``text`` is replaced."""
    kept = docs.drop(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = None
        for batch in batches:
            machine = machine or transducer(model)
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                lengths = np.array([len(x) if x.is_valid else 0 for x in part[ids]], np.int64)
                values = part[ids].flatten().to_numpy(zero_copy_only=False)
                yield part.append_column(text, machine.decode(values, offsets_of(lengths)))

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(text, StringType())]))


def encode_documents_job(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = encode_texts(docs, model).select("doc_id", "piece_ids")
    return decode_texts(coded, model).select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "decoded")
