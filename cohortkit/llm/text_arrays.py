"""Words of many texts at once, as NumPy arrays.

Words are runs of characters other than the space and U+0009 to U+000D. Looping over
words in Python would dominate the text operators, so a group of texts becomes one array
of code points, and word limits, word hashes and shingles follow from array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Characters handled together; bounds a task's memory whatever the number of texts.
CHUNK_CHARS = 250_000

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, kept for the next call."""
    if len(_powers.get("base", ())) < n:
        size = max(n, CHUNK_CHARS + 1)
        for name, value in (("base", _BASE), ("inverse", _INVERSE)):
            steps = np.full(size, value, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["base"][:n], _powers["inverse"][:n]


def chunks(texts: list[str | None], chars: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` with about ``chars`` characters each, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text or "") > chars:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)


class TextArrays:
    """Code points and word limits of a list of texts (a null text has no word).

    ``codes``: code points of all texts, each followed by a line break, A-Z lower-cased;
    ``text_starts``: position of each text's first character; ``starts`` and ``ends``:
    limits of each word; ``first_word``: index of each text's first word, and at the end
    the number of words.
    """

    def __init__(self, texts: list[str | None]):
        texts = [t or "" for t in texts]
        joined = "\n".join(texts) + "\n"
        raw = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.codes = np.where((raw >= 65) & (raw <= 90), raw + np.uint32(32), raw)
        lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.text_starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        space = (raw == 32) | ((raw >= 9) & (raw <= 13))
        before = np.concatenate(([True], space[:-1]))
        self.starts = np.flatnonzero(before & ~space)
        self.ends = np.flatnonzero(space & ~before)
        self.first_word = np.append(np.searchsorted(self.starts, self.text_starts), len(self.starts))

    def trim_marks(self) -> None:
        """Leave out ASCII punctuation at both ends of words, so that "word," equals "word"."""
        codes = self.codes
        mark = (codes > 32) & (codes < 127) & ~((codes >= 48) & (codes <= 57)) & ~((codes >= 97) & (codes <= 122))
        plain = np.flatnonzero(~mark)  # the line break after each text is plain, too
        first = plain[np.searchsorted(plain, self.starts)]
        last = plain[np.maximum(np.searchsorted(plain, self.ends) - 1, 0)] + 1
        self.starts, self.ends = np.minimum(first, self.ends), np.clip(last, np.minimum(first, self.ends), self.ends)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` characters."""
        base, inverse = _power_table(len(self.codes))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(self.codes + np.uint64(1)) * base)))
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        return mix((sums[ends] - sums[self.starts]) * inverse[self.starts])

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """For each text, the sorted distinct hashes of its ``width``-word shingles.

        A text with fewer words has one shingle, its whole word sequence; a text without
        words has none.
        """
        words = self.hashes()
        joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            joined = joined * _BASE + words[k:k + len(joined)]
        joined = mix(joined)
        sets = []
        for a, b in zip(self.first_word[:-1].tolist(), self.first_word[1:].tolist()):
            if b - a >= width:
                sets.append(np.unique(joined[a:b - width + 1]))
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for word in words[a:b]:
                    whole = whole * _BASE + word
                sets.append(mix(whole))
            else:
                sets.append(np.empty(0, np.uint64))
        return sets
