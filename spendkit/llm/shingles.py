"""Words and word shingles of texts, hashed in blocks with numpy."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


def lower_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_hashes(documents: list[list[bytes]], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all shingles of some documents, and where each document's begin.

    No document may be without words; one of fewer than ``size`` words is one
    shingle.  A shingle's hash is that of its bytes as a polynomial, taken from
    running sums, so its cost does not depend on its length.
    """
    text = np.frombuffer(b" ".join([b" ".join(words) for words in documents]), dtype=np.uint8)
    spaces = np.flatnonzero(text == 32)
    begins = np.concatenate(([0], spaces + 1))
    ends = np.concatenate((spaces, [len(text)]))
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[text] * _powers(_BASE, len(text)), out=sums[1:])

    n_words = np.asarray([len(words) for words in documents])
    n_shingles = np.maximum(n_words - size + 1, 1)
    starts = np.concatenate(([0], np.cumsum(n_shingles)[:-1]))
    shift = np.repeat(np.concatenate(([0], np.cumsum(n_words)[:-1])) - starts, n_shingles)
    first = np.arange(n_shingles.sum()) + shift
    last = first + np.repeat(np.minimum(n_words, size) - 1, n_shingles)
    hashes = (sums[ends[last]] - sums[begins[first]]) * _powers(_BASE_INVERSE, len(text))[begins[first]]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    return hashes, starts
