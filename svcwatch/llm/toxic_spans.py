"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is tagged clean or toxic. A word's evidence is that of the word
itself and of its first characters, which inflected insults share. Labels are
given for whole documents only, so the words to learn from are tagged first:
toxic are those of toxic documents whose word or beginning occurs there far
more often than chance allows. The field then learns weights for them and for
how tags follow each other.

Most words of a text carry no evidence. Runs of them are one matrix power, so
forward-backward visits only the others and is still exact for the whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from svcwatch.llm.arrays import lower_ascii, offsets_of, slices, span_keys, text_bytes, word_spans
from svcwatch.sources.tables import read_table

PREFIXES = (4, 5, 6, 7, 8)  # bytes
SAMPLE = 3000  # labelled documents that a fit reads at most, a third of them toxic if there are so many
SLICE = 1_000_000  # bytes of text scored at once; evidence takes about fifty times as much memory
_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[[c for c in range(256) if c >= 128 or chr(c).isalnum()]] = [c for c in range(256) if c >= 128 or chr(c).isalnum()]


@dataclass(frozen=True)
class SpanModel:
    """Weights of a fitted field; ``keys`` are sorted."""

    keys: np.ndarray  # evidence: words and beginnings of words
    weights: np.ndarray
    bias: float  # of the toxic tag, for every word
    follow: np.ndarray  # 2 x 2, from tag to tag
    unseen: float  # share of toxic documents among those without evidence


def word_evidence(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and evidence keys of each word, the word's own first, and the words of each row."""
    plain = _PLAIN[lower_ascii(data)]
    starts, ends, counts = word_spans(plain, offsets)
    keys = [span_keys(plain, starts, ends)]
    for n in PREFIXES:
        keys.append(np.where(ends - starts >= n, span_keys(plain, starts, np.minimum(starts + n, ends)) ^ np.uint64(n), np.uint64(0)))
    return starts, ends, np.stack(keys, axis=1), counts


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def forward_backward(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log messages into each place of chains of one length, from the left and from the right.

    ``scores`` is (chains, length), the toxic tag's score against the clean
    one's; ``steps`` is (chains, length - 1, 2, 2), the log weights between
    neighbours.
    """
    n, length = scores.shape
    left, right = np.zeros((n, length, 2)), np.zeros((n, length, 2))
    own = np.stack((np.zeros_like(scores), scores), axis=2)
    for t in range(1, length):
        left[:, t] = _log_sum((left[:, t - 1] + own[:, t - 1])[:, :, None] + steps[:, t - 1], 1)
    for t in range(length - 2, -1, -1):
        right[:, t] = _log_sum((right[:, t + 1] + own[:, t + 1])[:, None, :] + steps[:, t], 2)
    return left, right


def gap_steps(model: SpanModel, gaps: np.ndarray) -> np.ndarray:
    """Log weights between two words with ``gaps`` words without evidence between them."""
    step = np.exp(model.follow)
    quiet = np.exp([0.0, model.bias])
    # (follow · quiet)^gap · follow by eigenvalues, scaled by the largest, which leaves probabilities as they are.
    values, vectors = np.linalg.eig(step * quiet[None, :])
    order = np.argsort(-values.real)
    values, vectors = values.real[order], vectors.real[:, order]
    inverse = np.linalg.inv(vectors)
    powers = np.stack((np.ones(len(gaps)), (values[1] / values[0]) ** gaps), axis=1)
    return np.log(np.maximum(np.einsum("ij,nj,jk,kl->nil", vectors, powers, inverse, step), 1e-300))


def word_marginals(model: SpanModel, scores: np.ndarray, place: np.ndarray, counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Probability of the toxic tag for the words with evidence.

    ``scores`` and ``place`` (number within the text) are theirs, row after
    row; ``counts`` says how many each row has, ``words`` how many words in
    all. Rows advance together, longest chains last to leave.
    """
    out = np.zeros(len(scores))
    at = offsets_of(counts)
    order = np.argsort(-counts, kind="stable")
    order = order[counts[order] > 0]
    gaps = np.diff(place, prepend=-1) - 1
    first = at[:-1][counts > 0]
    gaps[first] = place[first]
    steps = gap_steps(model, gaps)
    own = np.stack((np.zeros(len(scores)), scores + model.bias), axis=1)
    left = np.zeros((len(scores), 2))
    size = counts[order]
    if len(first):
        left[first] = np.where(place[first, None] > 0, _log_sum(gap_steps(model, np.maximum(place[first] - 1, 0)) + np.array([0.0, model.bias])[None, :, None], 1), 0.0)
    for t in range(1, int(size[0]) if len(size) else 0):
        i = at[order[: np.searchsorted(-size, -t, side="left")]] + t
        left[i] = _log_sum((left[i - 1] + own[i - 1])[:, :, None] + steps[i], 1)
        left[i] -= left[i].max(axis=1, keepdims=True)
    right = np.zeros((len(scores), 2))
    tail = (at[1:] - 1)[counts > 0]
    rest = words[counts > 0] - 1 - place[tail]
    if len(tail):
        closing = _log_sum(gap_steps(model, np.maximum(rest - 1, 0)) + np.array([0.0, model.bias])[None, None, :], 2)
        right[tail] = np.where(rest[:, None] > 0, closing, 0.0)
    for t in range(2, int(size[0]) + 1 if len(size) else 0):
        i = at[order[: np.searchsorted(-size, -t, side="right")] + 1] - t
        right[i] = _log_sum((right[i + 1] + own[i + 1])[:, None, :] + steps[i + 1], 2)
        right[i] -= right[i].max(axis=1, keepdims=True)
    both = left + own + right
    out[:] = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -700, 700)))
    return out


def telling_keys(keys: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Keys whose documents are toxic far beyond chance, given how many documents have them.

    By Chernoff's bound, fewer than one key in twenty tables of this size
    gets in by luck. Nearly all of a key's documents must be toxic, as clean
    ones are rarer in the sample than among all documents.
    """
    order = np.argsort(keys, kind="stable")  # rows stay in order within a key
    keys, rows = keys[order], rows[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    keys, rows = keys[new], rows[new]
    names, first, total = np.unique(keys, return_index=True, return_counts=True)
    bad = np.add.reduceat(toxic[rows].astype(np.int64), first) if len(first) else total
    expected = total * toxic.mean()
    beyond = bad * np.log(np.maximum(bad, 1) / np.maximum(expected, 1e-9)) - (bad - expected)
    return names[(names != 0) & (bad > 0.9 * total) & (beyond > np.log(20.0 * max(1, (total > 2).sum())))]


def fit_spans(texts: list[str | None], toxic: np.ndarray, rounds: int = 150, context: int = 3) -> SpanModel:
    """Tag words by their telling keys, then fit the field to them and to the words around them."""
    toxic = np.asarray(toxic, bool)
    read = [word_evidence(*text_bytes(pa.array(texts[i : i + 200], pa.string())))[2:] for i in range(0, max(1, len(texts)), 200)]
    keys, counts = np.concatenate([r[0] for r in read]), np.concatenate([r[1] for r in read])
    rows = np.repeat(np.arange(len(texts)), counts)
    lexicon = np.unique(np.concatenate([telling_keys(keys[:, k], rows, toxic) for k in range(keys.shape[1])])) if len(rows) else np.zeros(0, np.uint64)
    found = _lookup(lexicon, keys)
    told = (found < len(lexicon)).any(axis=1)
    tags = told & toxic[rows]
    without = np.bincount(rows[told], minlength=len(texts)) == 0
    unseen = float(np.clip((toxic[without].sum() + 0.1) / (without.sum() + 1), 0.001, 0.45))
    # Words to learn from: those with evidence and some thousands of others, each with its neighbours in the text.
    centre = np.flatnonzero(told)
    centre = np.concatenate((centre, np.arange(0, len(rows), max(1, len(rows) // 5000))))
    span = centre[:, None] + np.arange(-context, context + 1)
    inside = (span >= 0) & (span < len(rows))
    span = span[(inside & (rows[np.clip(span, 0, len(rows) - 1)] == rows[centre][:, None])).all(axis=1)] if len(rows) else np.zeros((0, 2 * context + 1), np.int64)
    weights, bias, follow = np.zeros(len(lexicon) + 1), -2.0, np.zeros((2, 2))
    feature, tag = found[span], tags[span].astype(np.int64)
    moment = [np.zeros(len(weights) + 5), np.zeros(len(weights) + 5)]
    for r in range(1, rounds + 1 if len(span) else 1):
        scores = weights[feature].sum(axis=2) + bias
        steps = np.broadcast_to(follow, (len(span), span.shape[1] - 1, 2, 2))
        left, right = forward_backward(scores, steps)
        own = np.stack((np.zeros_like(scores), scores), axis=2)
        both = left + own + right
        whole = _log_sum(both[:, 0], 1)
        expected = np.exp(both[:, :, 1] - whole[:, None])
        miss = tag - expected
        pair = np.exp((left + own)[:, :-1, :, None] + steps + (own + right)[:, 1:, None, :] - whole[:, None, None, None]).sum(axis=(0, 1))
        seen = np.bincount((2 * tag[:, :-1] + tag[:, 1:]).ravel(), minlength=4).reshape(2, 2)
        slope = np.bincount(feature.ravel(), np.repeat(miss.ravel(), feature.shape[2]), len(weights))
        slope[-1] = 0.0  # keys without evidence
        slope = np.concatenate((slope, [miss.sum()], (seen - pair).ravel())) / len(span)
        slope -= 1e-4 * np.concatenate((weights, [bias], follow.ravel()))
        moment = [0.9 * moment[0] + 0.1 * slope, 0.99 * moment[1] + 0.01 * slope**2]
        move = 0.1 * (moment[0] / (1 - 0.9**r)) / (np.sqrt(moment[1] / (1 - 0.99**r)) + 1e-9)
        weights, bias, follow = weights + move[: len(weights)], bias + move[len(weights)], follow + move[len(weights) + 1 :].reshape(2, 2)
    return SpanModel(lexicon, weights, float(bias), follow, unseen)


def _lookup(lexicon: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each key's number in the lexicon, or the lexicon's length."""
    at = np.searchsorted(lexicon, keys)
    return np.where(np.append(lexicon, np.uint64(0))[at] == keys, at, len(lexicon)) if len(lexicon) else np.zeros(keys.shape, np.int64)


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE) -> tuple[list[str | None], np.ndarray]:
    """At most ``most`` labelled texts, chosen by a hash of their ids, a third of them toxic if there are so many.

    Only ids are matched to choose them. The chosen ones, ``most`` at most, are
    then broadcast, so texts never move but for the sample's own.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit("sample"))
    ids = labels.select("doc_id", label).join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = [ids.where(F.col(label) == y).orderBy(order).limit(n) for y, n in ((1, most // 3), (0, most - most // 3))]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1]).distinct()), "doc_id").orderBy(order).limit(most).collect()
    return [r.text for r in rows], np.array([r[label] == 1 for r in rows], bool)


def score_toxicity(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans``, the character ranges tagged toxic.

    A document's score is the probability that at least one of its words is
    toxic, with a small share for evidence that the model has never seen.
    Null and empty texts have that share and no spans. Repeated rows score
    alike; input columns with a result's name are replaced. Only the text
    counts.
    """
    kept = docs.drop("score", "toxic_spans")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE):
            data, offsets = text_bytes(batch[text])
            starts, ends, keys, counts = word_evidence(data, offsets)
            found = _lookup(model.keys, keys)
            told = np.flatnonzero((found < len(model.keys)).any(axis=1))
            rows = np.repeat(np.arange(batch.num_rows), counts)[told]
            per_row = np.bincount(rows, minlength=batch.num_rows)
            chance = word_marginals(model, model.weights[found[told]].sum(axis=1), told - offsets_of(counts)[rows], per_row, counts)
            clean = np.bincount(rows, np.log1p(-np.minimum(chance, 1 - 1e-12)), batch.num_rows)
            score = 1 - (1 - model.unseen) * np.exp(clean)
            hit = chance >= 0.5
            characters = offsets_of((data & 0xC0) != 0x80)
            first = characters[offsets[rows[hit]]]
            spans = pa.StructArray.from_arrays([pa.array((characters[x[told[hit]]] - first).astype(np.int32)) for x in (starts, ends)], ["start", "end"])
            at = pa.array(offsets_of(np.bincount(rows[hit], minlength=batch.num_rows)), pa.int32())
            yield batch.append_column("score", pa.array(score)).append_column("toxic_spans", pa.ListArray.from_arrays(at, spans))

    added = docs.sparkSession.createDataFrame([], "score double, toxic_spans array<struct<start: int, end: int>>").schema
    return kept.mapInArrow(run, type(added)([*kept.schema, *added]))


def held_out() -> Column:
    """True for the fifth of documents whose labels no fit may read."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> SpanModel:
    """Fit on the labelled documents that aren't held out."""
    told = labels.select("doc_id", "toxic").where(F.col("toxic").isNotNull() & ~held_out())
    return fit_spans(*sample_labelled(docs, told))


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, decision and offending spans of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out().alias("held_out"))
    scored = score_toxicity(docs, fit_on_labels(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")
