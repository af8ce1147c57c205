"""Byte-level BPE vocabularies as the tokenizers library stores them."""

from __future__ import annotations

import json
from functools import cache


@cache
def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: Latin-1's
    visible characters for themselves, the others from U+0100 on in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def token_bytes(token: str) -> bytes:
    table = byte_symbols()
    return bytes(table[c] for c in token)


def read_tokenizer(path: str) -> dict:
    """The parts of a tokenizer file that encoding needs: ``vocab`` (token to id), ``merges``
    (pairs in rank order) and ``added`` (content to id of tokens matched as they stand)."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    return {"vocab": parts["model"]["vocab"], "merges": [tuple(m) if isinstance(m, list) else tuple(m.split(" "))
                                                         for m in parts["model"]["merges"]],
            "added": {t["content"]: t["id"] for t in parts["added_tokens"]}}
