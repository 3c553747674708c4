"""Toxic spans: marginals against all tag sequences, and accuracy on texts that the fit hasn't seen."""

import itertools
import random

import numpy as np

from svcwatch.llm.toxic_spans import SpanModel, fit_spans, held_out, sample_labelled, score_toxicity, word_marginals
from tests.llm.texts import ODD, WORDS


def test_marginals_match_all_tag_sequences():
    rng = np.random.default_rng(2)
    model = SpanModel(np.zeros(0, np.uint64), np.zeros(1), -0.7, rng.normal(size=(2, 2)), 0.01)
    for words, place in ((7, [0, 3, 4]), (6, [2]), (5, [4]), (6, [0, 5]), (3, [0, 1, 2]), (1, [0]), (8, [1, 6])):
        scores = rng.normal(size=len(place)) * 2
        total, toxic = 0.0, np.zeros(len(place))
        for tags in itertools.product((0, 1), repeat=words):
            weight = sum(model.follow[a, b] for a, b in zip(tags, tags[1:])) + model.bias * sum(tags) + sum(s for s, p in zip(scores, place) if tags[p])
            total += np.exp(weight)
            toxic += np.exp(weight) * np.array([tags[p] for p in place])
        # Between two others without evidence, to check that rows don't mix.
        got = word_marginals(model, scores, np.array(place), np.array([0, len(place), 0]), np.array([4, words, 0]))
        assert np.allclose(got, toxic / total), (words, place)


def corpus(seed: int, n: int):
    """Texts made up for the test: a third hold an invented insult with varying endings."""
    rng = random.Random(seed)
    for i in range(n):
        words = [rng.choice(WORDS) + rng.choice(["", "en", "a"]) for _ in range(rng.randrange(20, 200))]
        if i % 3 == 0:
            for _ in range(rng.randrange(1, 4)):
                words.insert(rng.randrange(len(words)), "grubbl" + rng.choice(["er", "ing", "!", "est,", "", "ö", "s" + str(i)]))
        yield " ".join(words), i % 3 == 0


def test_unseen_texts_and_spans(spark):
    texts, toxic = zip(*corpus(1, 400))
    model = fit_spans(list(texts), np.array(toxic))
    fresh = [*corpus(2, 300)]
    docs = spark.createDataFrame([(i, t, 9) for i, (t, _) in enumerate(fresh)], "doc_id long, text string, score int")
    for r in score_toxicity(docs, model).collect():
        text, bad = fresh[r.doc_id]
        assert (r.score >= 0.5) == bad
        assert all(text[s.start : s.end].startswith("grubbl") for s in r.toxic_spans) and len(r.toxic_spans) == text.count("grubbl")


def test_odd_texts_and_fits(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)] + [(None, "x")], "doc_id long, text string")
    for texts, toxic in (([], []), ([None, ""], [True, False]), (["a b"], [True]), (["a b c", "d e f"] * 30, [True, False] * 30)):
        got = score_toxicity(docs, fit_spans(texts, np.array(toxic, bool))).collect()
        assert len(got) == len(ODD) + 1 and all(0 <= r.score <= 1 for r in got)
    assert docs.where(held_out()).count() < docs.count()
    assert score_toxicity(docs.limit(0), fit_spans([], np.zeros(0, bool))).count() == 0


def test_sample_has_labelled_documents_only(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)] + [(None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(10, 60)], "doc_id long, toxic int")
    texts, toxic = sample_labelled(docs, labels)
    assert {t: bool(y) for t, y in zip(texts, toxic)} == {f"text {i}": i % 4 == 0 for i in range(10, 40)} and len(texts) == 30
    texts, toxic = sample_labelled(docs, labels, most=6)
    assert len(set(texts)) == 6 and toxic.sum() == 2
