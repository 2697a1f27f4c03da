"""Byte-level BPE vocabularies, read from rank files, and an encoder that remembers words."""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import struct
from collections.abc import Callable

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The same vocabulary with the tokens added to it, such as the end-of-text mark.
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Splits a text into parts that are encoded each on its own; published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by a Python worker; beyond that it starts anew.
REMEMBERED = 800_000
_SPACED = re.compile(r"\s\s")
_BETWEEN = re.compile(r"(?<=\S)(?= \S)")


@functools.cache
def ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def rank_file(folder: str | None) -> str:
    """The rank file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def separable(text: str) -> list[str]:
    """Parts of a text, mostly words, that the split pattern never joins, so each can be encoded alone.

    The pattern always splits before a space that lies between two other characters.
    """
    if _SPACED.search(text):
        return _BETWEEN.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


class Remembered(dict):
    """What a function returns for each key; short keys are kept, and computed when first asked for."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> object:
        out = self.compute(key)
        if len(key) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = out
        return out


@functools.cache
def _encoder(path: str) -> Callable[[str], bytes]:
    import tiktoken

    encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(path), special_tokens={})

    def packed(word: str) -> bytes:
        ids = encoding.encode_ordinary(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    known = Remembered(packed)

    def encode(text: str) -> bytes:
        return b"".join(map(known.__getitem__, separable(text)))

    return encode


def chunk_encoder(folder: str | None = None) -> Callable[[], Callable[[str], bytes]]:
    """What makes, inside a task, a function from a text to its ids as little-endian 32-bit numbers."""
    return lambda: _encoder(rank_file(folder))


@functools.cache
def _marked_encoder(folder: str | None) -> Callable[[str], bytes]:
    path = rank_file(folder)
    with open(os.path.join(os.path.dirname(path), TOKENIZER_FILE), encoding="utf-8") as file:
        added = {token["content"]: struct.pack("<I", token["id"]) for token in json.load(file)["added_tokens"]}
    encode = _encoder(path)
    if not added:
        return encode
    marks = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})")

    def marked(text: str) -> bytes:
        parts = marks.split(text)
        return b"".join(added[part] if i % 2 else encode(part) for i, part in enumerate(parts))

    return marked


def marked_encoder(folder: str | None = None) -> Callable[[], Callable[[str], bytes]]:
    """Like ``chunk_encoder``, but tokens added to the vocabulary have their own ids wherever a text holds them."""
    return lambda: _marked_encoder(folder)
