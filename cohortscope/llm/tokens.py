"""Byte-pair token ids at the speed of word look-ups."""

from __future__ import annotations

import base64
import os
from array import array

import numpy as np

# How the vocabulary's tokenizer splits text before it merges byte pairs.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_WORDS = 300_000
SHORT = 1000  # characters


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, or the 50,257-token one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder(dict):
    """Encodes whole texts to little-endian 32-bit ids; strings of special tokens are ordinary text.

    No token reaches across a single space between two other characters, so a text is encoded as the
    known ids of its space-separated words. The words met last are remembered, ``MAX_WORDS`` at most.
    Texts with doubled or outer spaces go through the tokenizer as a whole.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokenizer = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= MAX_WORDS:
            self.clear()
        plain = word and not word[0].isspace() and not word[-1].isspace()
        ids = self[word] = self.direct(" " + word) if plain else None
        return ids

    def direct(self, text: str) -> bytes:
        """The ids that the tokenizer gives. A few come faster as a list; many take far less memory as a NumPy array."""
        if len(text) <= SHORT:
            return array("I", self.tokenizer.encode_ordinary(text)).tobytes()
        return self.tokenizer.encode_to_numpy(text).astype("<u4").tobytes()

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if words and first and not first[-1].isspace():
            try:
                return self.direct(first) + b"".join(map(self.__getitem__, words))
            except TypeError:  # a word that can't stand alone has no ids
                pass
        return self.direct(text)
