"""BPE encoding that computes the encoding of a shared word beginning once.

The distinct new words of a batch are sorted, which walks the trie of their
characters depth first. Each trie node keeps one fact: the last token of the
encoding of the characters down to it. That is enough, because a token can
follow another exactly when no merge would join across their border; a word's
encoding is read back from its last node. Encodings of frequent words stay in
a bounded cache of the Python worker.

The vocabulary is a ``tokenizers`` JSON file of the word-end kind: text is
composed (NFC) and lower-cased, white space separates words and is dropped,
and the last character of a word carries an end mark.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

#: Most words whose encodings a Python worker keeps between batches.
CACHED_WORDS = 200_000
#: Texts that are encoded together.
TEXTS_AT_ONCE = 1_000

#: Separators that str.split() cuts at although they are not white space to the vocabulary.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_LATIN_END = 0x250
_BEYOND_LATIN = re.compile("[^\x00-\u024f]")
_SPACE = re.compile("[^\\S\x1c-\x1f]+")


class TrieEncoder:
    """Encodes and decodes texts with one vocabulary file, given as its JSON text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = _token_strings(vocabulary)
        library = Tokenizer.from_str(vocabulary)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        # The same division into pieces for Latin text, where Python's own expressions can state it.
        # It only sees text between white space, so it need not exclude any.
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", "")
        for kind in "LN":
            members = (chr(c) for c in range(_LATIN_END) if unicodedata.category(chr(c))[0] == kind)
            pattern = pattern.replace(rf"\p{{{kind}}}", "".join(map(re.escape, members)))
        self.latin_pieces = re.compile(pattern).findall
        self.spelling = {c: "".join(piece for piece, _ in self.split(chr(c))) for c in range(_LATIN_END)}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            left, right, whole = self.ids[a], self.ids[b], self.ids[a + b]
            self.merged[left, right] = rank
            self.parts[whole] = (left, right, rank)
        # Each ending of a token, with its own id where it is a token too, else -1.
        self.tails = {t[i:]: -1 for t in self.ids for i in range(len(t))} | self.ids
        self.sizes = [len(t.removesuffix(self.end)) for t in self.tokens]
        self.edges: tuple[dict, dict] = ({}, {})
        self.borders: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that form at the left (0) or right (1) edge of a token, smallest
        first, each with the rank of the merge that takes it in."""
        known = self.edges[side]
        if token not in known:
            edge, outer, rank = [], token, float("inf")
            while True:
                edge.append((outer, rank))
                if outer not in self.parts:
                    break
                rank = self.parts[outer][2]
                outer = self.parts[outer][side]
            known[token] = edge[::-1]
        return known[token]

    def _border_holds(self, a: int, b: int) -> bool:
        """Whether no merge joins across the border between two neighbouring tokens."""
        holds = self.borders.get((a, b))
        if holds is None:
            left, right, i, j, holds = self._edge(a, 1), self._edge(b, 0), 0, 0, True
            while True:
                (x, taken_x), (y, taken_y) = left[i], right[j]
                across = self.merged.get((x, y), float("inf"))
                if across < taken_x and across <= taken_y and across != float("inf"):
                    holds = False
                    break
                if taken_x == taken_y == float("inf"):
                    break
                if taken_x <= taken_y:
                    i += 1
                else:
                    j += 1
            self.borders[a, b] = holds
        return holds

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Token ids of each word, spelled in the vocabulary's letters, by one walk of the words' trie.

        ``states[n]`` is the last token of the encoding of the current word's first n letters.
        """
        tails, borders, holds = self.tails.get, self.borders.get, self._border_holds
        encoded, states, path, end = {}, [-1], "", self.end
        for word in sorted(words):
            size = len(word)
            shared = min(len(path), size - 1)
            while word[:shared] != path[:shared]:
                shared -= 1
            del states[shared + 1:]
            for n in range(shared + 1, size + 1):
                mark = end if n == size else ""
                for start in range(n - 1, -1, -1):
                    token = tails(word[start:n] + mark)
                    if token is None:
                        raise ValueError(f"the vocabulary cannot spell {word!r}")
                    if token < 0:
                        continue
                    if start == 0:
                        break
                    before = states[start]
                    fits = borders((before, token))
                    if fits or fits is None and holds(before, token):
                        break
                states.append(token)
            path, n, ids = word[:size - 1], size, []
            while n:
                ids.append(states[n])
                n -= self.sizes[states[n]]
            states.pop()
            ids.reverse()
            encoded[word] = pack(f"<{len(ids)}I", *ids)
        return encoded

    def _chunks(self, text: str) -> list[str]:
        """The text's runs between white space, normalised; special tokens stand alone."""
        if self.special and self.special_split.search(text):
            chunks = []
            for part in self.special_split.split(text):
                chunks += [part] if part in self.special else self._normal(part)
            return chunks
        return self._normal(text)

    def _normal(self, text: str) -> list[str]:
        # Latin letters below U+0250 are composed already, and Python lower-cases them alike.
        text = self.normalize(text) if not text.isascii() and _BEYOND_LATIN.search(text) else text.lower()
        return _SPACE.split(text) if _NOT_SPACE.search(text) else text.split()

    def _pieces(self, chunk: str) -> list[str]:
        """The words of a chunk, spelled in the vocabulary's letters; a word of ASCII letters is one."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk]
        if _BEYOND_LATIN.search(chunk):
            return [piece for piece, _ in self.split(chunk)]
        return [piece.translate(self.spelling) for piece in self.latin_pieces(chunk)]

    def _learn(self, chunks: set[str]) -> None:
        """Add the encodings of new chunks to the cache."""
        pieces = {c: self._pieces(c) for c in chunks if c not in self.special}
        needed = {p for found in pieces.values() for p in found}
        # A word of ASCII letters is spelled as it is, so its encoding may be there from another text.
        known = {p: self.words[p] for p in needed & self.words.keys() if p.isascii() and p.isalpha()}
        known |= self.encode_words(needed - known.keys())
        for chunk, found in pieces.items():
            self.words[chunk] = b"".join(map(known.__getitem__, found))
        for chunk in chunks - pieces.keys():
            self.words[chunk] = pack("<I", self.special[chunk])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; null: none."""
        out, size, waiting = [], 0, []

        def flush():
            new = {c for chunks in waiting for c in chunks} - self.words.keys()
            if len(self.words) + len(new) > CACHED_WORDS:
                # Keep what this batch uses, and so the frequent words.
                used = {c for chunks in waiting for c in chunks}
                self.words = {c: self.words[c] for c in used - new}
            if len(self.borders) > CACHED_WORDS:
                self.borders.clear()
            self._learn(new)
            out.extend(b"".join(map(self.words.__getitem__, chunks)) for chunks in waiting)
            waiting.clear()

        for text in texts:
            waiting.append(self._chunks(text or ""))
            size += len(waiting[-1])
            if size > 300_000:
                flush()
                size = 0
        flush()
        return out


@lru_cache(1)
def _token_strings(vocabulary: str) -> list[str]:
    """The string of each token id."""
    spec = json.loads(vocabulary)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [""] * (1 + max(ids.values()))
    for token, i in ids.items():
        tokens[i] = token
    return tokens


@lru_cache(1)
def _encoder(vocabulary: str) -> TrieEncoder:
    return TrieEncoder(vocabulary)


def decode_ids(ids: bytes | None, tokens: list[str]) -> str:
    """The tokens' strings joined by spaces, as a vocabulary without a decoder reads back."""
    return " ".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def _vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _mapped(docs: DataFrame, columns: list[str], text: str, vocabulary_path: str, schema: str, values: Callable) -> DataFrame:
    """``columns`` of every row and what ``values`` makes of the token ids, a few texts at a time.

    The vocabulary file is read once on the driver and sent along (it has a few MB).
    """
    vocabulary = _vocabulary(vocabulary_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                made = values(encoder.encode(part.column(0).to_pylist()), encoder.tokens)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *made], [*columns, *new.names])

    new = StructType.fromDDL(schema)
    given = docs.select(F.col(text).alias("_text"), *columns)
    return given.mapInArrow(encode, StructType([*docs.select(*columns).schema, *new]))


def encode_documents(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, the tokens of the whole text as little-endian unsigned
    32-bit integers; a null or empty text has none. Columns of these names are replaced."""
    kept = [c for c in docs.columns if c not in ("n_tokens", "token_ids")]
    return _mapped(docs, kept, text, vocabulary_path, "n_tokens long, token_ids binary", lambda ids, _: [
        pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())])


def encoding_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of each text's token ids and of
    the text that they decode to, to compare encodings without storing them."""
    def digests(ids: list[bytes], tokens: list[str]) -> list[pa.Array]:
        return [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([sha256(i).hexdigest() for i in ids], pa.string()),
                pa.array([sha256(decode_ids(i, tokens).encode()).hexdigest() for i in ids], pa.string())]

    return _mapped(docs, ["doc_id"], "text", vocabulary_path, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
