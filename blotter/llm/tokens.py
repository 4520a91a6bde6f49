"""Token ids of documents by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from functools import cache, cached_property

import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k"
#: How the vocabulary's texts are cut before merging.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: Texts with several blanks in a row, or blanks other than space and line feed, aren't cut at every blank.
UNEVEN = re.compile(r"[^\S \n]|[ \n][ \n]|\x00")
#: Words remembered before a worker starts again, so that its memory stays bounded.
MOST_WORDS = 1 << 20


def _little_endian(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class WordIds(dict):
    """Ids of each word as little-endian 32-bit numbers, found on first use."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_WORDS:
            self.clear()
        ids = self[word] = _little_endian(self.encoding.encode_ordinary(word))
        return ids


class DocumentTokenizer:
    """Whole texts to ids, the same as the ``tokenizers`` library gives for the vocabulary's JSON file.

    No token spans a blank and what stands before it, so in evenly spaced
    texts each word is looked up by itself.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(VOCABULARY, pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})
        self.words = WordIds(self.encoding)
        self.file = os.path.join(folder, f"{VOCABULARY}.json")

    @cached_property
    def with_special(self) -> Tokenizer:
        return Tokenizer.from_file(self.file)

    def ids(self, text: str) -> bytes:
        """Little-endian 32-bit ids; none for an empty text."""
        if SPECIAL in text:
            return _little_endian(self.with_special.encode(text, add_special_tokens=False).ids)
        if UNEVEN.search(text):
            return _little_endian(self.encoding.encode_ordinary(text))
        words = text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00")
        return b"".join(map(self.words.__getitem__, words))


@cache
def tokenizer(folder: str | None = None) -> DocumentTokenizer:
    """The tokenizer of this process. ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return DocumentTokenizer(folder or os.environ["TOKENIZER_DIR"])
