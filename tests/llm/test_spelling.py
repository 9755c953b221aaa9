"""Near words and usual forms against brute force, over words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from roughspark.llm import spelling


def one_edit(word: str, other: str) -> bool:
    """Whether a letter left out of the longer word, or of both at one place, makes them equal."""
    short, long = sorted((word, other), key=len)
    if short == long or len(long) - len(short) > 1:
        return False
    cuts = (long[:i] + long[i + 1 :] for i in range(len(long)))
    if len(short) < len(long):
        return short in cuts
    return any(cut == short[:i] + short[i + 1 :] for i, cut in enumerate(cuts))


def expected(words: dict[str, int], factor: int) -> set[tuple]:
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= factor * n else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, n, len(near[w]), form[w], words.get(form[w]), root))
    return rows


def made_up_words(seed: int) -> dict[str, int]:
    rng = random.Random(seed)
    words = {}
    for _ in range(60):
        word = "".join(rng.choice("abñé") for _ in range(rng.randrange(4, 11)))
        for _ in range(6):
            words[word] = rng.choice([1, 2, 7, 7, 40, 300, 5000])
            at = rng.randrange(len(word))
            word = (word[:at] + rng.choice(["", "a", "ñx", word[at] * 2]) + word[at + 1 :])[:12].ljust(4, "b")
    return words | {"aaaaaaaaaa": 3, "aaaaaaaaa": 15, "aaaaaaaa": 75, "aaaaaaa": 375, "aaaaaa": 1875, "aaaaa": 9375}


@pytest.mark.parametrize("seed", range(3))
def test_forms_equal_brute_force(spark, seed):
    words = made_up_words(seed)
    found = spelling.variants(spark.createDataFrame(list(words.items()), "word string, n long"), factor=5)
    rows = [tuple(r[c] for c in ("word", "n", "n_near", "form", "form_n", "root")) for r in found.collect()]
    assert len(rows) == len(words)
    assert set(rows) == expected(words, 5)


def test_words_of_odd_texts(spark):
    long_text = "Überall naïve Straße-Überall " * 30_000
    texts = [None, "", "12 _ ×÷×÷×÷", "ÀÉABCD àéabcd Àéabcd", "ÀÉabcd ÀÉAbcd ÀÉabcD ÀÉabCd", "漢字abcdef漢字", long_text]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {r.word: r.n for r in spelling.count_words(docs, shortest=6, least=5).collect()}
    counted = Counter()
    for text in filter(None, texts):
        counted.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text))
    assert found == {w: n for w, n in counted.items() if len(w) >= 6 and n >= 5}


def test_no_words(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.variants(spelling.count_words(nothing)).collect() == []
    with pytest.raises(ValueError):
        spelling.variants(spark.createDataFrame([("abcdef", 1)], "word string, n long"), factor=1)
