"""Word shingles of whole texts as sorted sets of 64-bit hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash

_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_PART = 1 << 20
_KNOWN_WORDS = 1 << 19


class _WordHashes(dict):
    """Hashes of the words seen so far; started anew when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_hashes = _WordHashes()


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of about 1 MB that end at a blank."""
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + _PART)
        end = blank.start() if blank else len(text)
        yield text[start:end]
        start = end


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """The distinct runs of ``words`` words of a text, as ascending 64-bit hashes.

    ASCII letters are lower-cased and words split at ASCII white space.  A text
    with fewer words is one run; one without words has none.
    """
    found = [np.fromiter(map(_hashes.__getitem__, part.lower().split()), dtype=np.uint64)
             for part in _parts((text or "").encode("utf-8", "surrogatepass"))]
    of_words = np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)
    if not len(of_words):
        return of_words
    size = min(words, len(of_words))
    runs = np.full(len(of_words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        runs = (runs ^ of_words[k:len(of_words) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)
