"""Document quality rules as one Spark projection, without user functions.

A small table of thresholds over length, symbol, stop-word and line ratios is
compiled into a single boolean column. Spark evaluates it row by row next to
the scan, so it needs no shuffle and its memory is that of one text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from svcwatch.sources.tables import read_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LATIN = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZàáâãäåæçèéêëìíîïñòóôõöøùúûüýß"
WINDOW = 5

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = (
    "the of and to in is that it for was with as on be by at from this are or an a "
    "der die das und von ist den mit zu ein eine für auf nicht im dem sich des "
    "le la les de et en des que est un une du dans pour qui pas au sur par "
    "el los las y del se por con para su al lo como "
    "il di che e per non sono della o os as do da em um uma não het van een dat niet zijn"
).split()

#: (measure, lowest value, highest value, words a text must have for the rule to apply); None: open.
RULES: tuple[tuple[str, float | None, float | None, int], ...] = (
    ("mean_word_chars", 2.0, 15.0, 10),
    ("symbols_per_word", None, 0.2, 10),
    ("exclamations_per_word", None, 0.3, 10),
    ("stop_word_share", 0.01, None, 200),
    ("repeated_line_share", None, 0.5, 10),
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, also where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def count_of(text: Column, characters: str) -> Column:
    """How many of ``text``'s characters are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside a run of ``window`` words that the text holds twice or more, each word once.

    Texts whose windows all differ, most of them, are settled by a hash set.
    Otherwise the windows are sorted by key, those next to an equal one are
    kept, and the lengths that they cover are summed in order, so that a long
    text of nothing but repeats takes no quadratic time.
    """

    def covered(keys: Column) -> Column:
        pairs = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        again = bind(pairs, lambda s: F.filter(s, lambda x, j: (x["k"] == F.get(s, j - 1)["k"]) | (x["k"] == F.get(s, j + 1)["k"])))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            starts,
            none,
            lambda a, i: F.struct((i + window).alias("end"), (a["n"] + (i + window - F.greatest(i, a["end"])).cast("long")).alias("n")),
            lambda a: a["n"],
        )

    def of_words(w: Column) -> Column:
        last = F.size(w) - window
        keys = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(window))))
        return F.when(last < 1, F.lit(0).cast("long")).otherwise(
            bind(keys, lambda ks: F.when(F.size(F.array_distinct(ks)) == F.size(ks), F.lit(0).cast("long")).otherwise(covered(ks)))
        )

    return bind(words, of_words)


def compile_rules(rules: Sequence[tuple[str, float | None, float | None, int]], words: Column) -> Column:
    """One boolean column that is true where every rule of the table holds."""
    verdict = F.lit(True)
    for measure, low, high, least in rules:
        holds = F.lit(True)
        if low is not None:
            holds &= F.col(measure) >= low
        if high is not None:
            holds &= F.col(measure) <= high
        verdict &= (words < least) | holds
    return verdict


def judge_quality(docs: DataFrame, text: str = "text", rules: Sequence[tuple[str, float | None, float | None, int]] = RULES) -> DataFrame:
    """Measures of each text, ``base_failed`` and ``kept``, next to the input's other columns.

    The base rule fails texts under 10 words, and those with over a fifth of
    their words in five-word runs found twice or more. ``kept`` also needs
    every rule of the table; stop words are asked for only where most word
    characters are Latin letters, as those known are of such languages. A null text counts as empty and fails. The text
    itself isn't returned; input columns named like a result are replaced.
    Repeated rows are judged alike, and an empty table gives an empty one.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.translate(x, SPACE, "")) > 0)
    made = ["words", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_exclamations", "n_latin", *(r[0] for r in RULES), "base_failed", "kept"]
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text and c.lower() not in made]
    counted = docs.select(
        *rest,
        bind(
            text_words(body),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
                repeated_window_words(w).alias("n_repeat_words"),
            ),
        ).alias("words"),
        F.length(F.translate(body, SPACE, "")).cast("long").alias("word_chars"),
        count_of(body, SYMBOLS).alias("n_symbols"),
        count_of(body, "!").alias("n_exclamations"),
        count_of(body, LATIN).alias("n_latin"),
        bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("n_lines"),
    ).select(*rest, "words.*", "word_chars", "n_symbols", "n_exclamations", "n_latin", F.col("n_lines.n").alias("n_lines"), F.col("n_lines.again").alias("n_dup_lines"))
    n = F.greatest(F.col("n_words"), F.lit(1))
    measured = counted.withColumns(
        {
            "mean_word_chars": F.col("word_chars") / n,
            "symbols_per_word": F.col("n_symbols") / n,
            "exclamations_per_word": F.col("n_exclamations") / n,
            "stop_word_share": F.when(2 * F.col("n_latin") >= F.col("word_chars"), F.col("n_stop_words") / n).otherwise(1.0),
            "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        }
    )
    return measured.withColumn("kept", ~F.col("base_failed") & compile_rules(rules, F.col("n_words")))


def judge_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
