"""Packed pieces give back every document, in gapless sequences. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roughspark.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["the", "Don't", "été", "12345", "\n\n", "  ", "漢字", "­", "x" * 40, "<|endoftext|>", "🙂", "\x00", "...!"]
    texts = [" ".join(rng.choice(words) for _ in range(int(rng.lognormvariate(4.5, 1.5)))) for _ in range(150)]
    return [*texts, None, "", " ", "\t\r\n", "word " * 60_000, texts[0], texts[0]]


@pytest.fixture(scope="module")
def packed(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, offset int")
    return texts, packing.pack(docs.repartition(3), FILE).collect()


def test_pieces_give_back_the_tokens(packed):
    texts, rows = packed
    tokenizer = Tokenizer.from_file(FILE)
    pieces = defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 > 0
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
    for i, text in enumerate(texts):
        ids = [t for _, part, _ in sorted(pieces[i]) for t in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert {total for _, _, total in pieces[i]} == {len(ids)}


def test_sequences_are_gapless_and_nearly_full(packed):
    _, rows = packed
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    tokens = sum(r.length for r in rows)
    # At most one window more than needed in each of the three tasks, and one for uneven pieces.
    assert len(sequences) <= tokens / 1024 + 2 * 3


def test_differencing_on_small_numbers():
    sizes = np.array([8, 7, 6, 5, 4])
    parts = np.bincount(packing.difference(sizes, 2), sizes)
    assert sorted(parts) == [14, 16]  # the textbook result; the best split is 15 and 15
    assert packing.difference(np.array([5, 5, 1]), 1).tolist() == [0, 0, 0]


def test_window_count_rises_until_all_fit():
    sizes = np.array([6, 6, 6])
    windows = packing.fill_windows(sizes, 10)
    assert sorted(np.bincount(windows, sizes)) == [6, 6, 6]


def test_many_sizes_fit_and_stay_near_equal():
    rng = np.random.default_rng(1)
    for _ in range(20):
        sizes = rng.integers(1, 257, rng.integers(1, 900))
        sums = np.bincount(packing.fill_windows(sizes, 1024), sizes)
        assert sums.max() <= 1024 and len(sums) <= -(-sizes.sum() // 1024) + 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    found = packing.pack(docs, FILE)
    assert found.collect() == [] and found.schema["doc_id"].dataType.simpleString() == "string"
