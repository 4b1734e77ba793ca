"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
import re
from array import array

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
#: Closes every text.
END_ID = 1
#: Names in a text that are one token each.
SPECIAL = {"<|endoftext|>": 50256}

# How byte-level BPE splits a text before merging bytes. A run of white space leaves its last character to the word
# after it; texts are cut there, as a pattern that looks ahead takes a stack as deep as the run is long.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_RUN = re.compile(r"[^\S\x1c-\x1f]{2,}")
_SPECIAL = re.compile("(" + "|".join(map(re.escape, SPECIAL)) + ")")


class TextEncoder:
    """Encodes texts to packed little-endian 32-bit ids; the name of a special token becomes its id."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._bpe = tiktoken.Encoding("bpe", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        ids = array("I")
        for part in _SPECIAL.split(text):
            if part in SPECIAL:
                ids.append(SPECIAL[part])
                continue
            at = 0
            for run in _RUN.finditer(part):
                if run.end() < len(part):
                    ids.extend(self._bpe.encode_ordinary(part[at : run.end() - 1]))
                    at = run.end() - 1
            ids.extend(self._bpe.encode_ordinary(part[at:]))
        return ids.tobytes()
