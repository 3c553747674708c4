"""URL filtering by host and path rules with a bit-parallel wildcard automaton.

Every rule becomes one glob over a canonical URL, ``*.host/path*``, where the
first ``*`` stands for subdomains and so never takes a slash. The globs are
packed end to end into the bits of a few 64-bit words, and one Shift-And step
a byte moves all rules on at once, over all URLs of a batch together. Rules
can have wildcards of their own: ``*`` for any characters and ``?`` for one,
in the host without slashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from svcwatch.llm.arrays import text_bytes
from svcwatch.sources.tables import read_table

#: (verdict, host and path) of the site list in use.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_host(url: Column) -> Column:
    """Between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class RuleAutomaton:
    """All rules' globs in one Shift-And automaton of as many 64-bit words as they need.

    A rule's bits are one for each byte of ``.host/path``, a ``?`` being one
    too. Its first bit can be entered again at every character of the host,
    which is the glob's leading ``*``; its last bit, once reached, is kept as
    a match. Any other ``*`` lets the bit before it stay set.
    """

    def __init__(self, rules: Sequence[str]):
        globs = [("." + rule).rstrip("*").encode() for rule in rules]  # the path may go on in any case
        self.words = max(1, -(-sum(len(g) - g.count(b"*") for g in globs) // 64))
        self.takes = np.zeros((256, self.words), np.uint64)  # bits that a byte may set
        self.keeps = np.zeros((256, self.words), np.uint64)  # bits that stay set over a byte
        self.first = np.zeros(self.words, np.uint64)
        self.last: list[tuple[int, np.uint64]] = []
        at = 0
        for glob in globs:
            self.first[at // 64] |= np.uint64(1 << at % 64)
            path = glob.index(b"/")
            for i, byte in enumerate(glob):
                any_byte = np.arange(256)
                if i < path:
                    any_byte = any_byte[any_byte != ord("/")]
                if byte == ord("*"):
                    self.keeps[any_byte, (at - 1) // 64] |= np.uint64(1 << (at - 1) % 64)
                    continue
                word, bit = at // 64, np.uint64(1 << at % 64)
                if byte == ord("?"):  # one character: its first byte, then those that continue it
                    inner = any_byte & 0xC0 == 0x80
                    self.takes[any_byte[~inner], word] |= bit
                    self.keeps[any_byte[inner], word] |= bit
                else:
                    self.takes[byte, word] |= bit
                at += 1
            self.last.append(((at - 1) // 64, np.uint64(1 << (at - 1) % 64)))

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row for each text ``.host/path``, with the bits that it ever reached.

        A text leaves the scan at its end, or as soon as no rule can still
        match, so one very long URL costs no more than its host and the
        longest rule, unless it reached a ``*`` in a rule's path.
        """
        seen = np.zeros((len(offsets) - 1, self.words), np.uint64)
        rows = np.flatnonzero(np.diff(offsets))
        at, ends = offsets[:-1][rows], offsets[1:][rows]
        state = np.zeros((len(rows), self.words), np.uint64)
        in_host = np.ones(len(rows), bool)
        while len(rows):
            byte = data[at]
            moved = state << np.uint64(1)
            moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
            moved &= ~self.first  # a rule's last bit doesn't run into the next rule
            moved |= self.first * in_host[:, None].astype(np.uint64)
            state = moved & self.takes[byte] | state & self.keeps[byte]
            seen[rows] |= state
            in_host &= byte != ord("/")
            at = at + 1
            on = (at < ends) & (in_host | state.any(axis=1))
            rows, at, ends, state, in_host = rows[on], at[on], ends[on], state[on], in_host[on]
        return seen


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the longest ``rule`` that fits and its ``verdict`` to every row.

    ``rules`` are (verdict, ``host/path``) pairs. A rule fits its host and all
    subdomains where the URL's path starts with the rule's; ``*`` in it stands
    for any characters and ``?`` for one, no slash in the host. Without a fitting
    rule, ``rule`` is null and the verdict is ``default``. A null URL, or one
    without ``://``, has an empty host and path and fits no rule. Columns of
    the input that bear one of the four names are replaced. Repeated rows
    stay; an empty table gives an empty one. Ties between rules of one length
    go to the rule listed first.
    """
    if not all(re.fullmatch(r"[^/]+/.*", rule) for _, rule in rules):
        raise ValueError("a rule is a host, a slash and the start of a path")
    automaton = RuleAutomaton([rule for _, rule in rules])
    order = sorted(range(len(rules)), key=lambda i: (-len(rules[i][1]), i))
    names = pa.array([*(rules[i][1] for i in order), None], pa.string())
    verdicts = pa.array([*(rules[i][0] for i in order), default], pa.string())

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = automaton.matches(*text_bytes(batch["canonical"]))
            best = np.full(batch.num_rows, len(order))
            for rank in range(len(order) - 1, -1, -1):
                word, bit = automaton.last[order[rank]]
                best[(seen[:, word] & bit) != 0] = rank
            out = batch.drop_columns(["canonical"])
            yield pa.RecordBatch.from_arrays([*out.columns, names.take(pa.array(best)), verdicts.take(pa.array(best))], [*out.schema.names, "rule", "verdict"])

    kept = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict", "canonical")]
    named = urls.select(*(F.col(f"`{c}`") for c in kept), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    found = named.withColumn("canonical", F.concat(F.lit("."), "host", "path"))
    schema = StructType([*named.schema, StructField("rule", StringType()), StructField("verdict", StringType())])
    return found.mapInArrow(judge, schema)


def judge_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting site rule and verdict of every crawled page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")
