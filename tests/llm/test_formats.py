"""Chat formatting, token encoding and shards: exact round trips."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockledger.llm import chat, sequence_shards, trie_bpe


def test_conversations_read_back(spark):
    # Made-up turns, full of marks and escapes.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\s> [\\INST] <s>"), (2, 5, None, None), (2, 7, "tool", "[ROLE]x[SAYS]"),
            (2, 6, "[SAYS]", "["), (3, 0, "assistant", "first\\"), (3, None, "user", "<"), (3, 1, "assistant", "s>"), (3, 1, "assistant", "s>")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    for conv in (1, 2, 3):
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        text = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        learned = "".join(r[3] for r in turns if r[2] == "assistant")
        row = found[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), hashlib.sha256(text.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert found[1]["n_out_of_order"] == 0 and found[3]["n_out_of_order"] == 2
    assert chat.conversation_digests(formatted.where("false")).count() == 0


def test_templates_with_unclear_marks_are_refused():
    with pytest.raises(ValueError):
        chat.ChatTemplate(marks={"user": ("[A", "[AB")})


TEXTS = [None, "", "  ", "Don't we'll 'S 123 ½", "ΑΣ ΟΔΥΣΣΕΥΣ Σ", "İstanbul <|endoftext|>x", "a\x1cb\x1f c\x85d\xa0e", "é é", "!!!...aaaaaaaaaaaaaaaa",
         "日本語 テスト 😀", "hello\x00world", "The quick brown fox " * 200]


def test_encoding_equals_the_library(documents, words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*TEXTS, *[words(50, i, 3000) for i in range(30)]]
    library = Tokenizer.from_file(path)
    rows = trie_bpe.encode_documents(documents(texts), path).orderBy("doc_id").collect()
    digests = trie_bpe.encoding_digests(documents(texts), path).orderBy("doc_id").collect()
    for text, row, digest in zip(texts, rows, digests):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == expected
        back = library.decode(expected, skip_special_tokens=False)
        assert (digest["n_tokens"], digest["ids_sha256"]) == (len(expected), hashlib.sha256(row["token_ids"]).hexdigest())
        assert digest["decoded_sha256"] == hashlib.sha256(back.encode()).hexdigest()


@pytest.mark.parametrize("count", [1, 2, 3, 64, 1000, 4097])
def test_slots_are_a_permutation(count):
    slots = sequence_shards.permuted(np.arange(count), count, 7)
    assert sorted(slots) == list(range(count))
    assert count < 64 or (slots != sequence_shards.permuted(np.arange(count), count, 8)).any()


def test_shards_hold_every_token_once(documents, words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [*TEXTS, *[words(90, i) for i in range(30)]]
    with open(path, "rb") as f:
        encoding = sequence_shards._encoding(f.read())
    shards = sequence_shards.sequence_shards(documents(texts), path, length=16, per_shard=8).persist()
    rows = sequence_shards.sequences_from(shards, 0, 16, 8).orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    expected, found = [], []
    for i, t in enumerate(texts):
        ids = [*encoding.encode_ordinary(t or ""), 50256]
        expected += [(i, ids[at:at + 16]) for at in range(0, len(ids), 16)]
    for r in rows:
        found.append((r["doc_id"], np.frombuffer(r["tokens"], "<u2")[:r["n_tokens"]].tolist()))
    assert sorted(found) == sorted(expected)
    assert sequence_shards.sequences_from(shards, 21, 16, 8).orderBy("slot").collect() == rows[21:]
    assert shards.where(F.length("payload") != F.col("n_sequences") * 32).count() == 0
