"""Byte-level BPE ids of whole texts, with the ids of words kept for reuse."""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import tiktoken

# The split pattern that belongs to the vocabulary's rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Marks the end of a text; wherever it stands it is one token, numbered after the ranked ones.
END_OF_TEXT = "<|endoftext|>"


class JoinedSpaces(Exception):
    """More white space follows a space, so the text can't be cut there."""


class WordIds(dict):
    """The ids of a space and a word, as bytes; emptied when it holds ``most`` words."""

    def __init__(self, encoding: tiktoken.Encoding, most: int = 400_000) -> None:
        super().__init__()
        self.encode, self.most = encoding.encode_ordinary, most

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise JoinedSpaces
        if len(self) >= self.most:
            self.clear()
        ids = array("I", self.encode(" " + word)).tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids


class ByteTokenizer:
    """Encodes with a vocabulary file of base64 tokens and ranks; only the end-of-text mark is special."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.words = WordIds(self.encoding)
        self.end = array("I", [max(ranks.values()) + 1]).tobytes()

    @staticmethod
    @lru_cache(maxsize=2)
    def shared(path: str) -> ByteTokenizer:
        """One tokenizer for all tasks that a worker process runs."""
        return ByteTokenizer(path)

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit numbers in the machine's (little-endian) order."""
        return self.end.join(map(self.encode_plain, text.split(END_OF_TEXT)))

    def encode_plain(self, text: str) -> bytes:
        """The ids of a text without marks.

        The pattern never joins a word to the single space after it, so words can be encoded one by
        one. Runs of white space can span such a cut, so texts with any are encoded whole.
        """
        first, *words = text.split(" ")
        try:
            return array("I", self.encoding.encode_ordinary(first)).tobytes() + b"".join(map(self.words.__getitem__, words))
        except JoinedSpaces:
            return array("I", self.encoding.encode_ordinary(text)).tobytes()
