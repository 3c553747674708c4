"""Ids of the words that a worker has encoded, kept within a number of bytes."""

from __future__ import annotations

LONGEST = 100  # bytes; longer ones rarely come again, such as whole lines of a script without spaces
_ENTRY = 150  # bytes that Python needs for an entry besides its content


class KnownWords:
    """A worker keeps these from one task to the next and forgets all when they are full, so its memory has a bound."""

    def __init__(self, most_bytes: int = 48_000_000):
        self.most_bytes = most_bytes
        self.size = 0
        self.ids: dict[bytes, bytes] = {}  # as 32-bit numbers, which take a third of the memory of a tuple

    def keep(self, word: bytes, ids: bytes) -> bytes:
        """Remember the ids of ``word`` if it is short enough, and return them."""
        if len(word) <= LONGEST:
            self.size += len(word) + len(ids) + _ENTRY
            if self.size > self.most_bytes:
                self.ids.clear()
                self.size = len(word) + len(ids) + _ENTRY
            self.ids[word] = ids
        return ids
