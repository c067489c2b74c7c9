"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable

import regex

#: How the byte-level tokenizer splits a text into the pieces that merges never cross.
_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
PIECES = _PATTERN.format(L=r"\p{L}", N=r"\p{N}", S=r"\s")


@functools.cache
def splitter() -> Callable[[str], list[str]]:
    """Splits a text by :data:`PIECES`.

    ``re`` is twice as fast as ``regex`` but knows no letters or numbers as such, so it gets them as ranges.
    These end at U+FFFF; texts with characters beyond take the slower way.
    """
    low = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))

    def ranges(kind: str) -> str:
        runs = [m.span() for m in regex.finditer(f"{kind}+", low)]
        return "".join(f"{re.escape(low[a])}-{re.escape(low[b - 1])}" for a, b in runs)

    slow = regex.compile(PIECES).findall
    fast = re.compile(_PATTERN.format(L=ranges(r"\p{L}"), N=ranges(r"\p{N}"), S=ranges(r"\s"))).findall
    beyond = re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: slow(text) if not text.isascii() and beyond(text) else fast(text)


class Vocabulary:
    """Ids of byte strings; ``special`` holds the added tokens, which are found in texts first."""

    def __init__(self, file: bytes) -> None:
        stored = json.loads(file)
        # Bytes that print stand for themselves in the file, the others for characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.ids = {
            bytes(byte_of[c] for c in token): i
            for token, i in stored["model"]["vocab"].items()
            if token not in self.special
        }
        self.bytes_of = {i: token for token, i in self.ids.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}

    def encoder(self) -> Callable[[str], list[int]]:
        """Encodes a whole text; ids are those of the ``tokenizers`` library."""
        import tiktoken

        table = tiktoken.Encoding("", pat_str=PIECES, mergeable_ranks=self.ids, special_tokens=self.special)
        special = set(self.special)
        return lambda text: table.encode(text, allowed_special=special, disallowed_special=())


def vocabulary_file(tokenizer: str | None = None) -> bytes:
    """Content of a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        return file.read()
