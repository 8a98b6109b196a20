"""Hashed words of many texts at once, with numpy.

Texts are laid end to end as UTF-8 bytes. A polynomial running sum over the
bytes gives the 64-bit hash of any slice by one subtraction, so words, their
prefixes and their n-grams are hashed without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are worked on in pieces of about this many bytes, which bounds memory for texts of any length.
PIECE_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# Byte classes: 0 white space, 1 word characters (letters, digits, anything beyond ASCII), and each mark its own.
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[48:58] = _CLASS[65:91] = _CLASS[97:123] = _CLASS[128:] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(of: int, n: int) -> np.ndarray:
    steps = np.full(n, of, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads a 64-bit hash over all its bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def pieces(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, number of the text each byte belongs to), cut at white space; a null text has no bytes."""
    held: list[bytes] = []
    owners: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace") + b"\n"
        at = 0
        while at < len(data):
            end = min(len(data), at + PIECE_BYTES)
            if end < len(data):
                end = max(data.rfind(b" ", at, end), data.rfind(b"\n", at, end), at) + 1 if b" " in data[at:end] or b"\n" in data[at:end] else end
            held.append(data[at:end])
            owners.append(i)
            size += end - at
            at = end
            if size >= PIECE_BYTES:
                yield _laid_out(held, owners)
                held, owners, size = [], [], 0
    if held:
        yield _laid_out(held, owners)


def _laid_out(held: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(held), dtype=np.uint8), np.repeat(np.array(owners), [len(x) for x in held])


class Words:
    """The words and runs of one mark in a piece, with the hash of any part of them."""

    def __init__(self, data: np.ndarray, owner: np.ndarray, fold_case: bool):
        kind = _CLASS[data]
        edge = np.flatnonzero(np.concatenate(([True], (kind[1:] != kind[:-1]) | (owner[1:] != owner[:-1]))))
        end = np.append(edge[1:], len(data))
        keep = kind[edge] != 0
        self.start, self.end = edge[keep], end[keep]
        self.owner = owner[self.start]
        self.is_word = kind[self.start] == 1
        folded = _LOWER[data] if fold_case else data
        n = len(data) + 1
        self._sum = np.zeros(n, dtype=np.uint64)
        np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n)[:-1], out=self._sum[1:])
        self._shift = _powers(_BASE_INVERSE, n)

    def hashes(self, length: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first ``length`` bytes."""
        end = self.end if length is None else np.minimum(self.end, self.start + length)
        return mix((self._sum[end] - self._sum[self.start]) * self._shift[self.start])
