"""Operators over small tables, compared with brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from roughspark.llm import (
    decontamination,
    html_wrappers,
    language_id,
    minhash,
    quality,
    repeated_spans,
    simhash,
    source_mix,
    toxicity,
    url_rules,
)
from roughspark.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size string, _key int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Texts with copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    passage = sentence(rng, 70)
    base = [sentence(rng, rng.randrange(1, 160)) for _ in range(30)]
    mixed = [f"{sentence(rng, 9)} {passage} {sentence(rng, 8)}" for _ in range(5)]
    long_text = sentence(rng, 900)
    near = [long_text.replace(" a1 ", f" z{i} ", 1) + f" end{i}" for i in range(4)]
    odd = [None, "", " \n\t", "A", "Ü ß", "a b", "same same " * 60, "same same " * 70]
    return [*base, *mixed, passage, passage, *near, long_text, *odd, *base[:4]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "x", "y"][i % 3], "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_components(spark, nothing):
    edges = [(i + 1, i) for i in range(40)] + [(60, 70), (70, 60), (5, 5), (80, None)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(60, 60), (70, 60)}
    assert len(found) == 43
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups(docs, texts, nothing):
    def plain(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = [plain(t) for t in texts]
    root = list(range(len(texts)))
    for _ in root:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_near_copies_with_repeated_ids(spark):
    rng = random.Random(7)
    a, b, c = (sentence(rng, 80) for _ in range(3))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (4, c), (None, a), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (None, a), (None, a)], key=str)


def without_repeats(texts):
    """Words, removed words and a hash of the kept ones for each text, by looking up every window."""
    seen, want = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for j in range(len(words) - 49):
            if seen.setdefault(tuple(words[j : j + 50]), i) < i:
                keep[j : j + 50] = [False] * 50
        kept = b" ".join(w for w, k in zip(words, keep) if k)
        want[i] = (len(words), len(words) - sum(keep), hashlib.sha256(kept).hexdigest())
    return want


def test_repeated_spans(docs, texts, nothing):
    found = repeated_spans.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == without_repeats(texts)
    assert all(r["size"] == "clash" and r["_key"] == 1 for r in found)
    assert all(r.kept_text == r.text for r in found if not r.n_removed)
    assert repeated_spans.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_repeated_spans_with_branches(spark, monkeypatch, broadcast):
    """Texts strung together from pieces of a few long ones: paths branch, end inside each other, and go in circles."""
    monkeypatch.setattr(repeated_spans, "MOST_BROADCAST", broadcast)
    rng = random.Random(11)
    sources = [sentence(rng, 400).split() for _ in range(4)] + [["a", "b", "c"] * 130]
    texts = []
    for _ in range(60):
        cuts = [(rng.choice(sources), rng.randrange(300), rng.randrange(30, 200)) for _ in range(rng.randrange(1, 5))]
        texts.append(" ".join(w for words, at, n in cuts for w in words[at : at + n]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = repeated_spans.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == without_repeats(texts)


def test_contamination(spark, docs, texts, nothing):
    long_text = texts[10] if len(texts[10].split()) > 20 else texts[35]
    items = [(1, " ".join(texts[35].split()[5:40]).upper()), (2, "A b"), (3, None), (4, "same same same"), (5, long_text)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {i: i + 32 for i in range(65, 91)}
    windows = {}
    for item, text in items:
        words = word.findall((text or "").translate(lower))
        size = min(13, len(words))
        for i in range(len(words) - size + 1) if words else ():
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = word.findall((text or "").translate(lower)), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if who := windows.get(tuple(words[j : j + size])):
                    hit |= set(range(j, j + size))
                    found |= who
        want[i] = (len(hit), sorted(found))
    got = decontamination.find_contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_hit, list(r.item_ids)) for r in got} == want
    assert decontamination.find_contamination(nothing, benchmark).count() == 0


def test_source_mix(spark, nothing):
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randrange(0, 30)), rng.choice(["a", "b", "b", "c", "d", None])) for i in range(3000)]
    rows += [(1, "x y", "a"), (1, "x y", "a"), (9000, None, "e"), (None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mix.with_copies(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 2 for r in found)
    assert sorted(map(str, found)) == sorted(map(str, source_mix.with_copies(docs.repartition(7)).collect()))
    total = sum(r["size"] for r in found)
    targets = {r.source: (r.source_size, r.target) for r in found}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * size for size, t in targets.values())
    for source, (_, target) in targets.items():
        assert abs(sum(r["size"] * r.copies for r in found if r.source == source) - target) <= 60
    assert source_mix.mix(docs).count() == sum(r.copies for r in found)
    assert source_mix.mix(nothing).count() == 0


def test_language(spark):
    rng = random.Random(1)
    letters = {"aa": "abcde ", "bb": "bcdfgé "}
    rows = [(i, "".join(rng.choices(letters[k], k=60)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.fit(docs.where("doc_id < 80"))
    odd = spark.createDataFrame([(200, None, "und"), (201, " 12 !", "und"), (202, "", "und")], docs.schema)
    tested = docs.where("doc_id >= 80").union(odd).withColumn("p", language_id.identify(docs.text, trees))
    assert all(r.p.lang_pred == r.lang for r in tested.collect())
    # In each context the probabilities of all bytes add up to at most one.
    model = np.array([trees.lengths(bytes([97, b]) ) - trees.lengths(b"a") for b in range(256) if not 65 <= b <= 90])
    assert (np.exp2(-model).sum(axis=0) <= 1.0001).all()


def test_quality(texts):
    rng = random.Random(2)
    good = [sentence(rng, 80) for _ in range(80)]
    bad = ["%% ".join(sentence(rng, 5).upper().split() * 12) for _ in range(80)]
    x = quality.features([t.encode() for t in good + bad])
    label = np.repeat([1.0, 0.0], 80)
    fitted = quality.train(x[::2], label[::2])
    assert ((fitted.score(x[1::2]) >= 0.5) == (label[1::2] == 1)).mean() > 0.95
    odd = fitted.score(quality.features([(t or "").encode() for t in texts]))
    assert np.isfinite(odd).all() and (odd >= 0).all() and (odd <= 1).all()
    factors = np.arange(12.0).reshape(4, 3)
    row = np.array([[1.0, -2.0, 0.5, 3.0]])
    pairs = sum(row[0, i] * row[0, j] * factors[i] @ factors[j] for i in range(4) for j in range(i))
    assert quality._pairs(row, factors)[0][0] == pytest.approx(pairs)


def test_toxicity():
    """Invented insults: every word that starts with "grubb", and "vorkel" itself."""
    rng = random.Random(4)
    insults = ["grubbax", "grubbil", "grubbon", "vorkel"]
    toxic = [f"{sentence(rng, 20)} {rng.choice(insults)} {sentence(rng, 9)}." for _ in range(120)]
    clean = [sentence(rng, 30) + "." for _ in range(240)]
    model = toxicity.train(toxic[::2] + clean[::2], np.repeat([1.0, 0.0], [60, 120]))
    assert model.stems == ["grubb", "vorkel "]
    score = model.score(np.array([model.patterns(t) for t in toxic[1::2] + clean[1::2] + [""]]))
    assert (score[:60] >= 0.7).all() and (score[60:] < 0.7).all()
    plain, aimed = model.patterns("a vorkel"), model.patterns("you vorkel. b")
    assert plain.argmax() != aimed.argmax() and plain.sum() == aimed.sum() == 1
    assert toxicity.train([], np.array([])).stems == []


def test_threats_need_a_target():
    """Made-up clauses: a threat word alone says nothing, one with a target before or after it does."""
    model = toxicity.ToxicityModel([])
    texts = ["Storms destroy old roofs. Storms destroy barns. Cuts hurt.", "I will hurt you.", "they murder"]
    score = model.score(np.array([model.patterns(t) for t in texts]))
    assert score[0] < 0.1 and (score[1:] >= 0.7).all()


def test_fit_on_labelled_rows(spark):
    """Odd rows teach nothing: null texts, ids and labels, other labels, repeated label rows, labels without a text."""
    rng = random.Random(8)
    rows = [(i, sentence(rng, 30) + (" vorkel vorkel." if i % 2 else ".")) for i in range(80)]
    docs = spark.createDataFrame([*rows, (80, None), (None, "x"), (81, "")], "doc_id long, text string")
    known = [(i, i % 2) for i in range(80)]
    odd = [(1, 1), (1, 1), (80, 1), (None, 0), (2, None), (3, 7), (999, 1), (81, 0)]
    labels = spark.createDataFrame([*known, *odd], "doc_id long, label int")
    model = toxicity.fit(docs, labels)
    assert model.stems == ["vorkel "]
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(docs.text, model).alias("s")).collect()}
    assert all((scores[i] >= 0.7) == (i % 2 == 1) for i in range(80)) and scores[80] == scores[81] < 0.7
    assert toxicity.fit(docs, labels.limit(0)).stems == []
    machine = quality.fit(docs, labels)
    found = docs.select(quality.quality_score(docs.text, machine).alias("s")).collect()
    assert len(found) == 83 and all(0 <= r.s <= 1 for r in found)


def test_minhash(docs, texts, nothing):
    assert len(minhash.signatures(pa.array(texts, pa.string()))) == len(texts)
    found = {r.doc_id: r for r in minhash.with_next(docs).collect()}
    assert all(found[i].next_text == texts[i - 1] for i in range(len(texts)))
    assert all(found[i].next_fingerprint == found[(i - 1) % len(texts)].fingerprint for i in found)
    assert minhash.with_next(nothing).count() == 0
    groups = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs).collect()}
    first = len(texts) - 4
    assert [groups[first + i] for i in range(4)] == [0, 1, 2, 3]
    assert len({groups[i] for i in range(37, 42)}) == 1


@pytest.mark.parametrize("tile", [minhash.TILE, 4096])
def test_minhash_large_band(spark, monkeypatch, tile):
    """Texts that all share one band, in pairs of near copies: each pair is found, also across tiles."""
    rng = random.Random(6)
    pairs = [sentence(rng, 60) for _ in range(40)]
    rows = [(2 * i + k, text + " end" * k) for i, text in enumerate(pairs) for k in (0, 1)]
    monkeypatch.setattr(minhash, "fingerprint", lambda text: F.lit(bytes(2 * minhash.PERMUTATIONS)))
    monkeypatch.setattr(minhash, "TILE", tile)
    monkeypatch.setattr(minhash, "MOST_TEXTS", tile // 512)
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(i, i - i % 2) for i in range(80)}


def test_url_rules(spark):
    urls = [f"http://{h}.example.net/{p}/{i}" for i, (h, p) in enumerate([("bad", "x"), ("bad", "y"), ("ok", "x"), ("ok", "y")] * 30)]
    pages = spark.createDataFrame([(u, "bad." in u) for u in urls], "url string, bad boolean")
    mined = url_rules.mine_rules(pages)
    odd = [(None,), ("no address",), ("http://A.Example.ORG/es/1?x",), ("ftp://org",), ("x://notexample.org/es/",)]
    asked = spark.createDataFrame(odd + [(urls[0],), (urls[2],)], "url string")
    rules = {"org/": "allow", "example.org/es/": "block"}
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(asked, mined, rules).collect()}
    assert found == {
        None: ("", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "ftp://org": ("org", "", None, "allow"),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        urls[0]: ("bad.example.net", "/x/0", None, "block"),
        urls[2]: ("ok.example.net", "/x/2", None, "allow"),
    }


def test_url_rules_need_evidence(spark):
    """A host with one bad page is no evidence in a small table; one with ten is, however large the table."""
    few = [(f"http://h{i}.example.net/", i % 4 == 0) for i in range(100)]
    assert url_rules.mine_rules(spark.createDataFrame(few, "url string, bad boolean")).count() == 0
    many = spark.range(20_000).selectExpr("concat('http://h', id div 2000, '.example.net/') url", "id % 50 = 0 bad")
    host = spark.range(10).selectExpr("'http://trap.example.net/' url", "true bad")
    assert [r.tokens for r in url_rules.mine_rules(many.union(host)).collect()] == [["host=trap"]]
    assert url_rules.mine_rules(many.limit(0)).count() == 0


def test_main_text(spark):
    def page(body):
        return f"<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav>{body}<footer>(c)</footer></body>"

    rows = [
        ("a", page("<article><h1>One &amp; two</h1><p>First<br>line<p>Second <b>bold</b></article>"), "One & two\n\nFirst line\n\nSecond bold"),
        ("a", page("<article><h1>T</h1><p>Only</p><section class='comments'><p>Nice!</p></section></article>"), "T\n\nOnly"),
        ("b", page("<div class='ad'>Buy</div><div id='text'><p>Some words</p><p>and more</p></div>"), "Some words\n\nand more"),
        ("b", page("<div class='ad'>Buy</div><div id='text'><p>Other</p></div>"), "Other"),
        ("b", None, ""),
        (None, "", ""),
        ("c", "<p>cut off <b", "cut off"),
        *(("d", page(f"<div>{'The same notice. ' * 9}<br>{own}</div>"), "The same notice. " * 9 + own) for own in ("One", "Two")),
        ("e", "<body class='right-sidebar'><div class='site-footer'>(c)</div><p>Words</p></body>", "Words"),
        ("f", page("<article class='post has-comments'><p>Story</p></article>"), "Story"),
        ("g", page("<main class='search'><div class='no-sidebar'><p>Found</p></div></main>"), "Found"),
    ]
    pages = spark.createDataFrame([(i, h, p, 7) for i, (h, p, _) in enumerate(rows)], "id int, host string, html string, text int")
    found = {r.id: (r.text, r.n_chars) for r in html_wrappers.extract_main_text(pages).collect()}
    assert found == {i: (t, len(t)) for i, (_, _, t) in enumerate(rows)}


def test_main_text_of_deeply_nested_pages(spark):
    deep = ["<div>" * 100_000 + "Deep", "<p>Above</p>" + "<div><b>" * 30_000 + "One<div>Two" + "</i></div>" * 30_000 + "<p>Below"]
    pages = spark.createDataFrame([(i, f"h{i}", page) for i, page in enumerate(deep)], "id int, host string, html string")
    found = {r.id: r.text for r in html_wrappers.extract_main_text(pages).collect()}
    assert found == {0: "Deep", 1: "Above\n\nOne\n\nTwo\n\nBelow"}


def test_nothing_to_learn_from(spark, texts):
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, label int")
    machine = quality.fit(docs, labels)
    assert {r[0] for r in docs.select(quality.quality_score(F.col("text"), machine)).collect()} == {0.5}
    trees = language_id.fit(docs)
    found = [r[0] for r in docs.select(language_id.identify(F.col("text"), trees)).collect()]
    letters = [any(c.isalpha() for c in t or "") for t in texts]
    assert [(r.lang_pred, r.score) for r in found] == [(None if some else "und", 0.0) for some in letters]
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == sum(letters)


def test_pipeline_of_odd_tables(spark, scratch_dir, texts):
    """The whole pipeline over no documents, and over documents with nulls and repeated rows."""
    rng = random.Random(8)
    schema = "doc_id long, text string, lang string, source string, n_chars long, _found int"
    item = sentence(rng, 20)
    rows = [(i, t, "xx" if i % 2 else None, None, None, 1) for i, t in enumerate(texts)]
    rows += [(900, item, "xx", "s", 1, 1), (None, sentence(rng, 90), None, "s", 1, 1), rows[3], rows[3]]
    spark.createDataFrame([(0, item), (1, None)], "item_id int, text string").write.parquet(f"{scratch_dir}/0/benchmark.parquet")
    spark.read.parquet(f"{scratch_dir}/0/benchmark.parquet").write.parquet(f"{scratch_dir}/1/benchmark.parquet")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/1/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/0/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/0").count() == 0
    mix = corpus_pipeline.run(spark, f"{scratch_dir}/1")
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "_found", "copy"]
    kept = {r.doc_id for r in mix.collect()}
    assert 900 not in kept and kept and not kept & {i for i, t in enumerate(texts) if not (t or "").strip()}
