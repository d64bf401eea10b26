"""Length buckets and token alignment against the tokenizer libraries and plain loops."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stockledger.llm import length_buckets, token_alignment
from stockledger.session import new_table_path

# Made-up texts: odd white space, special tokens, bytes that no piece covers.
TEXTS = [None, "", " ", "  two  spaces ", "a\n b\r\n c", "<|endoftext|> and <s>x</s>", "a▁b", "naïve café 日本語 😀 \x00", "it's a\xa0b", "x" * 5000,
         "thhe orndand tionble, " * 70, "thhe orndand tionble, " * 70, "\t tab", "wordʼs ½ 12345"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_pieces_give_back_every_token(spark, documents, files):
    texts = [*TEXTS, " " * 300_000]
    library = Tokenizer.from_file(files[0])
    pieces = length_buckets.write_length_buckets(documents(texts), files[0], new_table_path(spark, "buckets"), longest=64)
    rows = pieces.collect()
    digests = {r["sequence_id"]: r for r in length_buckets.piece_digests(pieces).collect()}
    assert len(digests) == len(rows)
    for doc, text in enumerate(texts):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        assert np.frombuffer(b"".join(r["tokens"] for r in own), "<u4").tolist() == expected
        assert [r["length"] for r in own] == length_buckets.piece_lengths(len(expected), 64)
        for r in own:
            assert len(r["tokens"]) == 4 * r["length"] and r["length"] in (1, 2, 4, 8, 16, 32, 64) and r["doc_tokens"] == len(expected)
            assert digests[r["sequence_id"]]["ids_crc32"] == zlib.crc32(r["tokens"])
    assert length_buckets.write_length_buckets(documents([]), files[0], new_table_path(spark, "buckets")).count() == 0


def test_group_ends_equal_common_ends():
    draw = np.random.default_rng(1)
    for _ in range(300):
        n = draw.integers(1, 60)
        a, b = (sorted({*draw.choice(n, draw.integers(0, n), replace=False).tolist(), int(n)}) for _ in range(2))
        last_a, last_b = token_alignment.group_ends(a, b)
        assert [x for x, last in zip(a, last_a) if last] == [x for x, last in zip(b, last_b) if last] == sorted({*a} & {*b})


def _plain_alignment(text, library, model, bytes_a):
    """Ids and byte ends of both tokenizers by the libraries alone; nothing where a text is changed."""
    if not text:
        return [], []
    given = f" {text}".encode()
    a = [(i, bytes_a(i)) for i in library.encode(f" {text}", add_special_tokens=False).ids]
    pieces = [(i, model.id_to_piece(i)) for i in model.encode(text)]
    b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in pieces]
    if b"".join(x for _, x in a) != given or b"".join(x for _, x in b) != given:
        return [], []
    return tuple([(i, end) for (i, _), end in zip(side, np.cumsum([len(x) for _, x in side]).tolist())] for side in (a, b))


def test_alignment_equals_plain_loops(documents, files, words):
    texts = [*TEXTS, *[words(40, i, 3000) for i in range(20)]]
    library, model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    library.encode_special_tokens = True
    decoded = token_alignment.ByteVocabulary(open(files[0], encoding="utf-8").read()).tokens
    sides = [_plain_alignment(t, library, model, decoded.__getitem__) for t in texts]
    links = []
    for a, b in sides:
        starts_a, starts_b = [0, *(e for _, e in a)], [0, *(e for _, e in b)]
        links.append([(x, y) for (x, end_a), begin_a in zip(a, starts_a) for (y, end_b), begin_b in zip(b, starts_b)
                      if begin_a < end_b and begin_b < end_a])
    counts = Counter(link for each in links for link in each)
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(highest.get(y, 0), n)
    found = {r["doc_id"]: r for r in token_alignment.link_report(documents(texts), *files).collect()}
    lists = {r["doc_id"]: r for r in token_alignment.align_documents(documents(texts), *files).collect()}
    for doc, ((a, b), own) in enumerate(zip(sides, links)):
        common = sorted({e for _, e in a} & {e for _, e in b})
        groups = [[[i for i, e in side if lo < e <= hi] for side in (a, b)] for lo, hi in zip([0, *common], common)]
        spelled = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        r = found[doc]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(a), len(b), len(groups), len(own)), texts[doc]
        assert r["groups_sha256"] == (hashlib.sha256(spelled.encode()).hexdigest() if groups else "")
        assert r["count_sum"] == sum(counts[x] for x in own) and r["n_best"] == sum(counts[x] == highest[x[1]] for x in own)
        assert lists[doc]["a_ids"] == [i for i, _ in a] and lists[doc]["b_ids"] == [i for i, _ in b]
        assert lists[doc]["a_sizes"] == [len(g[0]) for g in groups] and lists[doc]["b_sizes"] == [len(g[1]) for g in groups]
    assert token_alignment.link_report(documents([]), *files).count() == 0
