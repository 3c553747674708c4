"""Small texts made up for the tests, odd ones among them."""

from __future__ import annotations

import random

WORDS = "the of and to in is thin oral stone river lamp café naïve größe 東京 été 42 well-known don't a.b x".split()


def prose(seed: int, n: int) -> str:
    """``n`` random words with punctuation, line breaks and double spaces between them."""
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", " ", ", ", ".\n", "  "]) for _ in range(n))


ODD = [None, "", " ", "\n\n", "x", "!?", "the", "the of and", "a" * 300, "ab" * 500, "\t tab\x0bfeed\x0c\r\n", "é" * 60, "日本語 テキスト 😀\x00 z", "   x  y"]


def rows(n: int = 40) -> list[tuple[int, str | None]]:
    """(id, text) with odd texts, exact copies, near copies and a long text."""
    texts = ODD + [prose(i, 5 + 7 * i) for i in range(n)]
    texts += [prose(30, 5 + 7 * 30), prose(30, 5 + 7 * 30) + "and more", "start " + prose(20, 5 + 7 * 20), prose(99, 4000)]
    return [(3 * i + 1, t) for i, t in enumerate(texts)]
