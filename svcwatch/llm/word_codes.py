"""Token ids of whole texts from a byte-level BPE tokenizer, encoding each distinct word of a batch once.

A byte-level BPE tokenizer first splits a text where white space follows a
character that isn't, and no token crosses such a place. So a text's ids are
those of its words end to end, and a batch has far fewer distinct words than
words.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np

from svcwatch.llm.arrays import SPACES, binary_rows, offsets_of, take_rows
from svcwatch.llm.known_words import KnownWords

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_STOP = np.array([chr(b) in ".,!?;:" for b in range(256)])


def _byte_letters() -> str:
    """The character that byte-level BPE vocabularies write for each byte: its own where that is printable."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(rest)) for b in range(256))


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets at which texts can be cut without changing their ids, ends included.

    These are white space after an ASCII or two-byte character that isn't
    white space, a full stop or the like after a letter, and what follows a
    single line break.
    """
    if not len(data):
        return np.zeros(1, np.int64)
    before = np.zeros(len(data), np.uint8)
    before[1:] = data[:-1]
    two_before = np.zeros(len(data), np.uint8)
    two_before[2:] = data[:-2]
    solid = (before > 32) & (before < 127) | (before >= 128) & (two_before >= 0xC3) & (two_before < 0xE0)
    cut = solid & SPACES[data] | _LETTER[before] & _STOP[data]
    cut |= (before == 10) & ~SPACES[data] & (data < 128) & (two_before > 32) & (two_before < 127)
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.append(np.flatnonzero(cut), len(data))


class TextEncoder:
    """Ids as the tokenizers library gives them with ``add_special_tokens=False``; see ``text_encoder``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.known = KnownWords()

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        bare = text[1:] if text[:1] == " " else text
        if bare.isalpha() and max(bare) < "ɐ":  # one run of letters: the split step has nothing to do
            return array("I", [t.id for t in self.model.tokenize(word.decode("latin-1").translate(self.letters))]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows end to end, and the offsets of the rows."""
        cuts = word_cuts(data, offsets)
        coded = binary_rows(data, cuts).dictionary_encode()
        words, known = coded.dictionary.to_pylist(), self.known
        ids = []
        for word in words:
            found = known.ids.get(word)
            ids.append(known.keep(word, self._word(word)) if found is None else found)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        values = np.frombuffer(b"".join(ids), np.uint32)
        out, per_word = take_rows(values, offsets_of(lengths), coded.indices.to_numpy())
        return out, offsets_of(per_word)[np.searchsorted(cuts, offsets)]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """A worker's encoder, which keeps the words it knows from one task to the next."""
    return TextEncoder(path)
