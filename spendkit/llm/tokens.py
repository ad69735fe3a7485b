"""Token ids of whole texts, as packed little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"

# How this vocabulary splits a text before it merges bytes within each part.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def default_tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_of_letter() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PackedEncoder:
    """Encodes texts with a byte-level BPE vocabulary file, without adding special tokens.

    tiktoken, loaded with the file's own vocabulary, gives the same ids about
    five times as fast as tokenizers, which is kept for the texts that spell
    out the name of a special token.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        letters = _byte_of_letter()
        ranks = {
            bytes(letters[c] for c in token): i
            for token, i in self._tokenizer.get_vocab(with_added_tokens=False).items()
            if token not in self._special
        }
        self._bpe = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> array:
        """The ids of ``text`` as an array of unsigned 32-bit integers."""
        if any(s in text for s in self._special):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids)
        return self.encode_ordinary(text)

    def encode_ordinary(self, text: str) -> array:
        """Like ``encode``, but the spelled-out name of a special token is text like any other."""
        return array("I", self._bpe.encode_ordinary(text))


@lru_cache(maxsize=2)
def encoder(path: str) -> PackedEncoder:
    """One encoder per process and vocabulary, reused by all of a worker's tasks."""
    return PackedEncoder(path)
