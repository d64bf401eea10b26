"""Very long texts of one kind of character."""

from __future__ import annotations

import os
import time

import numpy as np

from stockledger.llm import sequence_shards, toxicity


def test_a_long_word_is_restored_in_one_pass():
    restorer = toxicity.Restorer(np.zeros((toxicity.N_CLASSES,) * 3))
    text, start = "ab" * 500_000 + ".", time.monotonic()
    assert restorer.restore(text) == text and time.monotonic() - start < 20


def test_long_white_space_reads_back(spark, documents):
    path, texts = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), [" " * 1_000_000 + "a b", "\n" * 700_000, "c"]
    rows = sequence_shards.token_sequences(documents(texts), path).collect()
    with open(path, "rb") as f:
        encoding = sequence_shards._encoding(f.read())
    for doc, text in enumerate(texts):
        own = sorted((r["part"], r["n_tokens"], r["tokens"]) for r in rows if r["doc_id"] == doc)
        ids = np.concatenate([np.frombuffer(tokens, "<u2")[:n] for _, n, tokens in own])[:-1]
        assert encoding.decode(ids.tolist()) == text
