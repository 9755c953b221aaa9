"""Toxicity by a weighted finite-state grammar over clauses.

Words are read as one of a few classes: insults, threats, targets, negations
and words that report speech.  Small transducers, one for each kind of context,
mark an insult or threat that follows their word in the same clause; composed,
they give each match one pattern, such as an insult aimed at someone in
reported speech.  A text's score adds a weight for each pattern that occurs.

Insults are learnt: words and word beginnings that occur in toxic texts, and in
others so rarely that it can't be chance.  The weights of the patterns are
learnt from the same texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughspark.llm.minhash import signatures
from roughspark.llm.samples import labelled_sample

CONTEXTS = {
    "target": "you your he she they them vous tu il elle ils du sie er ihr ihnen usted ustedes ellos ella",
    "negation": "not no never isn't aren't ne pas jamais nicht kein keine nie nunca jamás",
    "report": "said says wrote called claimed quoted dit écrit sagte schrieb nannte dijo escribió",
}
THREATS = "kill hurt murder destroy strangle tuer frapper töten umbringen schlagen matar golpear"
# Pattern = kind (insult or threat) and the contexts that precede it in its clause.
PATTERNS = 2 * 2 ** len(CONTEXTS)
# The bit of a state that tells of a target.
AIMED = 1 << list(CONTEXTS).index("target")

_CLAUSE = re.compile(r"[.!?;:|\n]+")
_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")


def compose(contexts: dict[str, str]) -> dict[tuple[int, str], tuple[int, int | None]]:
    """The product of the context transducers: ``(state, class) -> (state, pattern or None)``.

    A state is the set of contexts seen in the clause, one bit each.
    """
    table: dict[tuple[int, str], tuple[int, int | None]] = {}
    for state in range(2 ** len(contexts)):
        for bit, name in enumerate(contexts):
            table[state, name] = (state | 1 << bit, None)
        for kind, name in enumerate(("insult", "threat")):
            table[state, name] = (state, 2 * state + kind)
    return table


GRAMMAR = compose(CONTEXTS)
CLASSES = {word: name for name, words in {**CONTEXTS, "threat": THREATS}.items() for word in words.split()}


@dataclass
class ToxicityModel:
    stems: list[str]
    bias: float = -4.0
    # Before any text is seen, each pattern but a threat to nobody speaks for toxicity, more weakly when negated or reported.
    weights: np.ndarray = field(default_factory=lambda: prior_weights())

    @cached_property
    def insult(self) -> re.Pattern:
        return re.compile("|".join(map(_stem_pattern, self.stems)) if self.stems else r"(?!)")

    @cached_property
    def match(self) -> re.Pattern:
        """Finds texts and clauses that can hold a pattern at all."""
        words = [*self.stems, *(word + " " for word in THREATS.split())]
        return re.compile(r"(?<![^\W_])(?:" + "|".join(map(_stem_pattern, words)) + ")")

    def patterns(self, text: str) -> np.ndarray:
        """How many matches of each pattern the text has."""
        counts = np.zeros(PATTERNS)
        text = text.lower()
        if not self.match.search(text):
            return counts
        for clause in _CLAUSE.split(text):
            if not self.match.search(clause):
                continue
            state, found = 0, []
            for word in _WORD.findall(clause):
                kind = "insult" if self.insult.match(word) else CLASSES.get(word)
                if kind:
                    state, pattern = GRAMMAR[state, kind]
                    if pattern is not None:
                        found.append(pattern)
            for pattern in found:
                # The target of a threat may also follow it.
                counts[pattern | (2 * (state & AIMED) if pattern % 2 else 0)] += 1
        return counts

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + _strength(counts) @ self.weights, -30, 30)))


def _stem_pattern(stem: str) -> str:
    return re.escape(stem.rstrip()) + (r"(?![^\W_])" if stem.endswith(" ") else "")


def prior_weights() -> np.ndarray:
    state = np.arange(PATTERNS) // 2
    softened = (state >> list(CONTEXTS).index("negation") & 1) + (state >> list(CONTEXTS).index("report") & 1)
    to_nobody = (np.arange(PATTERNS) % 2 == 1) & (state & AIMED == 0)
    return np.where(to_nobody, 0.0, 6.0 / (1 + softened))


def _strength(counts: np.ndarray) -> np.ndarray:
    """One match counts in full, further ones less and less."""
    return np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0)


def learn_stems(toxic: list[str], clean: list[str], chance: float = 0.05) -> list[str]:
    """Words and word beginnings that speak for toxicity; a word's end is a space.

    A beginning has at least four letters.  It is chosen if so few clean texts
    have it that, were it unrelated to toxicity, ``chance`` such beginnings
    would be expected among all candidates.  Of beginnings that occur in as
    many texts, the longest stands for all; longer forms of a chosen one are
    left out.
    """

    def beginnings(text: str) -> set[str]:
        words = {w + " " for w in _WORD.findall(text.lower()) if len(w) >= 4}
        return {w[:n] for w in words for n in range(4, min(len(w), 16) + 1)}

    toxic = _without_copies(toxic)
    found = Counter(stem for text in toxic for stem in beginnings(text))
    found = {stem: n for stem, n in found.items() if n >= 3}
    others = Counter(stem for text in clean for stem in beginnings(text) if stem in found)
    share = len(toxic) / max(1, len(toxic) + len(clean))
    longer = Counter()
    for stem, n in found.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], n)
    chosen: set[str] = set()
    for stem, n in sorted(found.items(), key=lambda x: (len(x[0]), x[0])):
        few = others[stem]
        if longer[stem] == n or few > n / 50 or any(stem[:i] in chosen for i in range(4, len(stem))):
            continue
        if comb(n + few, few) * share**n * (1 - share) ** few * len(found) <= chance:
            chosen.add(stem)
    return sorted(chosen)


def _without_copies(texts: list[str], alike: float = 0.2) -> list[str]:
    """Texts that share few shingles with those before them; copies would make any of their words look telling."""
    prints = signatures(pa.array(texts, pa.string()))
    kept: list[int] = []
    for i, own in enumerate(prints):
        if not kept or (prints[kept] == own).mean(axis=1).max() < alike:
            kept.append(i)
    return [texts[i] for i in kept]


def fit(docs: DataFrame, labels: DataFrame, most: int = 1500) -> ToxicityModel:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, label)``: about ``most`` whole texts of each label, 0 and 1."""
    table = labelled_sample(docs.where("text is not null"), labels, most).toArrow()
    texts, labels = (table.sort_by("doc_id").column(c).to_pylist() for c in ("text", "label"))
    return train(texts, np.array(labels, float))


def train(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    toxic = sorted({t for t, y in zip(texts, labels) if y})
    clean = sorted({t for t, y in zip(texts, labels) if not y})
    model = ToxicityModel(learn_stems(toxic, clean))
    x = _strength(np.array([model.patterns(t) for t in texts]).reshape(len(texts), PATTERNS))
    bias, weights, prior = model.bias, model.weights.copy(), prior_weights()
    for _ in range(2000 if len(texts) else 0):
        error = 1 / (1 + np.exp(-np.clip(bias + x @ weights, -30, 30))) - labels
        bias -= 0.5 * (error.mean() + 0.001 * (bias + 4))
        weights -= 0.5 * (x.T @ error / len(texts) + 0.001 * (weights - prior))
    return ToxicityModel(model.stems, float(bias), weights)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that the whole text is toxic; a null text is empty."""

    @F.arrow_udf("double")
    def of_texts(texts: pa.Array) -> pa.Array:
        counts = [model.patterns(t.as_py() or "") for t in texts]
        return pa.array(model.score(np.array(counts).reshape(len(counts), PATTERNS)))

    return of_texts(text)
