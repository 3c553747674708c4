"""Chat conversations as token ids with a loss mask, and back.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. The two control strings are
reserved ids beyond the tokenizer's vocabulary, spliced between segments that
are encoded apart, so no text can produce them. In case ids are turned into
plain text, control strings inside a text are escaped as well: ``<|`` gets a
backslash in between, and one more if it has some already.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcwatch.llm.arrays import offsets_of, slices, text_bytes
from svcwatch.llm.word_codes import text_encoder

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """Like a text, and without line breaks, as the first one ends the role."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids and loss mask of each turn: ``conv_id``, ``turn``, ``ids``, ``loss``.

    A conversation is its turns' ids end to end. Turns are encoded where they
    lie, so one huge conversation is spread like any other rows. The mask is
    true on the ids of assistant texts alone. Null roles and texts count as
    empty; repeated rows are turns of their own; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slices(batches, "text", 2_000_000):
            encoder = encoder or text_encoder(tokenizer)
            start = encoder.tokenizer.get_vocab_size()
            roles = [r or "" for r in batch["role"].to_pylist()]
            segments = [s for role, text in zip(roles, batch["text"].to_pylist()) for s in (escape_role(role) + "\n", escape(text or ""), "\n")]
            ids, at = encoder.encode(*text_bytes(pa.array(segments, pa.string())))
            heads, texts, tails = at[:-1:3], at[1::3], at[2::3]
            splice = np.stack((heads, tails), axis=1).ravel()
            whole = np.insert(ids, splice, np.tile(np.array([start, start + 1], np.uint32), len(roles)))
            turn = 2 * np.arange(len(roles))  # reserved ids before each turn
            learned = np.array([r == LEARNED_ROLE for r in roles], np.int64)
            edges = np.zeros(len(whole) + 1, np.int64)
            np.add.at(edges, texts + turn + 1, learned)
            np.add.at(edges, tails + turn + 1, -learned)
            offsets = pa.array(np.append(heads + turn, len(whole)), pa.int32())
            mask = pa.array(np.cumsum(edges)[:-1] > 0)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], pa.ListArray.from_arrays(offsets, pa.array(whole.astype(np.int32))), pa.ListArray.from_arrays(offsets, mask)], ["conv_id", "turn", "ids", "loss"])

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    return rows.mapInArrow(run, "conv_id long, turn long, ids array<int>, loss array<boolean>")


def read_turns(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Role, text, text under the loss mask and formatted length of each turn, from its ids alone."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        decoder = Tokenizer.from_file(tokenizer)
        start = decoder.get_vocab_size()
        for batch in batches:
            turns = [ids.values.to_numpy() for ids in batch["ids"]]
            masks = [m.values.to_numpy(zero_copy_only=False) for m in batch["loss"]]
            if not all(t[0] == start and t[-2] == start + 1 and (t >= start).sum() == 2 for t in turns):
                raise ValueError("a turn doesn't begin and end with its control ids")
            inner = decoder.decode_batch([t[1:-2].tolist() for t in turns], skip_special_tokens=False)
            learned = decoder.decode_batch([t[m].tolist() for t, m in zip(turns, masks)], skip_special_tokens=False)
            parts = [x.split("\n", 1) for x in inner]
            out = {
                "conv_id": batch["conv_id"],
                "turn": batch["turn"],
                "role": pa.array([unescape_role(role) for role, _ in parts], pa.string()),
                "text": pa.array([unescape(text) for _, text in parts], pa.string()),
                "loss_text": pa.array([unescape(x) for x in learned], pa.string()),
                "chars": pa.array([len(START) + len(x) + len(END) + 1 for x in inner], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(out)

    return formatted.mapInArrow(run, "conv_id long, turn long, role string, text string, loss_text string, chars long")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``read_turns``, with digests of its turns and of what the loss mask covers.

    Turns go by number, those of one number by role and text, turns without a
    number first. A conversation is hashed turn by turn as it streams past in
    order, so its length doesn't matter for memory.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, state = None, None

        def row() -> pa.RecordBatch:
            n, all_turns, loss_chars, loss, chars = state
            return pa.RecordBatch.from_pylist([{"conv_id": open_id, "n_turns": n, "turns_sha256": all_turns.hexdigest(), "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}], schema=arrow)

        for batch in batches:
            for conv, role, text, learned, chars in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "loss_text", "chars"))):
                if state is None or conv != open_id:
                    if state is not None:
                        yield row()
                    open_id, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += chars
        if state is not None:
            yield row()

    arrow = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
