"""Quality measures against plain Python over whole texts."""

import random
import re

from svcwatch.llm.quality_rules import judge_documents_job, judge_quality
from tests.llm.texts import prose, rows


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = {}
    for w in windows:
        counts[w] = counts.get(w, 0) + 1
    again = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def test_measures_match_plain_python(spark):
    texts = [t for _, t in rows()] + ["# a | b\n" * 40, "a b c d e f " * 3, "x " * 3000, prose(1, 60) + "one two three four five six " + prose(2, 60) + "one two three four five six"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = judge_quality(docs).collect()
    assert {r.doc_id: tuple(r[c] for c in COLUMNS) for r in got} == {i: measured(t) for i, t in enumerate(texts)}
    assert not any(r.kept for r in got if r.base_failed)


def test_junk_goes_and_prose_stays(spark):
    clean = "The river runs past the old mill, and nobody in the town remembers who built it or why."
    texts = [clean, " ".join(w + "$$$" for w in clean.split()), " ".join(w + "!!" for w in clean.upper().split()), clean + "\n" + "\n".join(["same old line here"] * 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.kept for r in judge_quality(docs).orderBy("doc_id").collect()] == [True, False, False, True]


def test_stop_words_are_asked_for_in_latin_texts_only(spark):
    rng = random.Random(1)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(5))
    docs = [(i, " ".join(word(letters) for _ in range(250))) for i, letters in enumerate(("абвгдежз", "αβγδεζη", "bcfghjkq"))]
    assert [r.kept for r in judge_quality(spark.createDataFrame(docs, "doc_id long, text string")).orderBy("doc_id").collect()] == [True, True, False]


def test_runs_no_python_and_keeps_other_columns(spark, sf0001):
    docs = spark.createDataFrame([(1, "a b", 7, "z")], "doc_id long, text string, kept int, note string")
    assert judge_quality(docs).select("note", "kept").collect() == [("z", False)]
    plan = judge_documents_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert judge_quality(docs.limit(0)).count() == 0
