"""Byte-level BPE vocabularies of the ``tokenizers`` library, encoded at speed.

Such a JSON file spells every byte as one printable character. Read back to
bytes, its tokens serve a faster encoder that gives the same ids; the few texts
that this encoder refuses (very long runs of white space) go to the library.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How texts are split into pieces before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes that such a vocabulary shows as themselves; the others follow from U+0100 on.
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [b for b in range(256) if b not in _SHOWN]
_BYTE_OF = {chr(b): b for b in _SHOWN} | {chr(0x100 + i): b for i, b in enumerate(_HIDDEN)}


class ByteVocabulary:
    """Encodes texts with one vocabulary, given as its JSON text.

    With ``special`` the strings of special tokens inside a text become their ids,
    as the library does by default; without it they are plain text.
    """

    def __init__(self, vocabulary: str, special: bool = True):
        spec = json.loads(vocabulary)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {bytes(map(_BYTE_OF.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in added}
        self.tokens = [b""] * (1 + max([*ids.values(), *added.values()]))
        for token, i in [*ids.items(), *((t.encode(), i) for t, i in added.items())]:
            self.tokens[i] = token
        self._special = set(added) if special else set()
        self._fast = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ids, special_tokens=added)
        self._vocabulary = vocabulary

    @cached_property
    def _library(self) -> Tokenizer:
        library = Tokenizer.from_str(self._vocabulary)
        library.no_truncation()
        library.no_padding()
        library.encode_special_tokens = not self._special
        return library

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special=self._special, disallowed_special=())
        except ValueError:
            return np.array(self._library.encode(text, add_special_tokens=False).ids, np.uint32)
