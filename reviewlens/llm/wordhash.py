"""Hashes of all words of many texts at once, in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

#: Bytes hashed at a time; longer texts are taken in parts that end between words.
PART = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = re.compile(rb"[ \t-\r]")


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes each word and its first ``beginning`` bytes.

    By default words are runs of ASCII letters and digits and of all characters beyond ASCII, in lower case. With
    ``between_spaces``, words are whatever stands between ASCII white space, and only A-Z are put in lower case.
    """

    def __init__(self, beginning: int, between_spaces: bool = False):
        self._beginning, self._between_spaces = beginning, between_spaces
        self._make_powers(PART + 1)
        self._in_word = np.full(256, between_spaces)
        if between_spaces:
            self._in_word[[32, *range(9, 14)]] = False
        else:
            self._in_word[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

    def _make_powers(self, n: int) -> None:
        self._up, self._down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(hash of the word, hash of its beginning) for every word in order, and the words of each text."""
        found, counts = [np.zeros((0, 2), np.uint64)], np.zeros(len(texts), np.int64)
        parts: list[bytes] = []
        owners: list[int] = []
        size = 0

        def hash_parts() -> None:
            hashes, words = self._hash(parts)
            found.append(hashes)
            np.add.at(counts, owners, words)

        for k, text in enumerate(texts):
            data = text.encode("utf-8", "replace").lower() if self._between_spaces else text.lower().encode("utf-8", "replace")
            for part in text_parts(data):
                if parts and size + len(part) >= PART:
                    hash_parts()
                    parts, owners, size = [], [], 0
                parts.append(part)
                owners.append(k)
                size += len(part) + 1
        if parts:
            hash_parts()
        return np.concatenate(found), counts

    def _hash(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b" ".join(parts), np.uint8)
        if len(data) >= len(self._up):  # a word longer than a part
            self._make_powers(len(data) + 1)
        inside = np.concatenate([[False], self._in_word[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._up[: len(data)], out=total[1:])
        hashes = np.stack([total[end], total[np.minimum(end, start + self._beginning)]], axis=1)
        hashes = (hashes - total[start, None]) * self._down[start, None]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        borders = np.cumsum([0, *(len(p) + 1 for p in parts)])
        return hashes, np.diff(np.searchsorted(start, borders))


def text_parts(data: bytes) -> Iterator[bytes]:
    """``data`` cut at white space into parts of about half of PART, or longer if a word is."""
    at = 0
    while len(data) - at > PART // 2:
        space = _SPACE.search(data, at + PART // 4)
        end = space.end() if space else len(data)
        yield data[at:end]
        at = end
    yield data[at:]
