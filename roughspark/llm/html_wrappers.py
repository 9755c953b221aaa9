"""Main text of web pages by wrappers inferred for each host.

A wrapper is a union-free regular expression over the tags of a host's pages,
kept as a tree: each element may be optional or repeated, and its text is
either fixed or a slot that differs between pages.  It is inferred by aligning
the pages of a host one after the other.  Where two pages differ, elements that
only one of them has become optional, neighbours of the same kind become a
repeated group, and differing texts become slots.

The wrapper then tells where a host keeps its main text: inside its article or
main element if it has one, otherwise in the slots that hold running text
rather than links.  Menus, headers, footers, sidebars, notices, adverts, forms
and reader comments are left out wherever they stand.

Pages are aligned where they are read.  Each task returns one wrapper for each
host that it has seen, and these are aligned again in two steps, so the pages
of one host never meet in one task.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roughspark.operators.joins import skew_safe_join

# Hosts whose wrappers, a few KB each, are sent to every executor at most.
MOST_BROADCAST = 2000
# Wrappers that one task holds before it passes them on.
MOST_HELD = 5000
# Wrappers of a host are aligned in this many groups first.
GROUPS = 32
# Elements within this many others belong to the innermost of these.
DEEPEST = 500

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>"
    r"|</?[a-z][^<>]*\Z"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_NEXT = {
    "p": set("address article aside blockquote details div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "head": {"body"},
}
_ASIDE_TAGS = set("nav footer aside form button dialog menu head".split())
# Whole names only: "has-comments" or "right-sidebar" tell how an element is laid out, not what it holds.
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "disclaimer footer login masthead menu modal nav navbar navigation newsletter notice notices popup promo promos promotion "
    "related replies respond share sharing sidebar signup social sponsor sponsored sponsors subscribe toolbar widget complementary "
    "contentinfo search ad-banner ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comments-area comments-section "
    "cookie-banner cookie-consent cookie-notice main-menu main-nav main-navigation nav-menu newsletter-signup page-footer "
    "related-articles related-posts search-form share-buttons site-footer site-nav site-navigation social-links social-share "
    "widget-area".split()
)
# Elements that hold a page or its article, whatever their names say.
_NEVER_ASIDE = {"html", "body", "main", "article"}

# An element of a wrapper: its kind, whether it is optional or repeated, a hash of its text (null for a slot),
# the characters of its own text and of the links in it, and its child elements.
KIND, OPTIONAL, REPEATED, TEXT, CHARS, LINKED, PARTS = range(7)


def read_page(page: str) -> Iterator[tuple[str, str]]:
    """The page as ``open``, ``close``, ``text``, ``link`` (linked text) and ``space`` events, with missing ends filled in.

    Elements that are nested too deep only part blocks of text, as ``edge`` events.
    """
    stack, links = [], 0
    unclosed: Counter = Counter()

    def close() -> tuple[str, str]:
        unclosed[stack[-1]] -= 1
        return ("close" if len(stack) <= DEEPEST else "edge"), stack.pop()

    for m in _TOKEN.finditer(page):
        if m["text"]:
            yield ("link" if links else "text"), m["text"]
        elif m["tag"]:
            tag = m["tag"].lower()
            if tag in _INLINE:
                if tag == "a":
                    links = 0 if m["end"] else 1
                elif tag == "br":
                    yield "space", ""
            elif m["end"]:
                closed = None
                while unclosed[tag] and closed != tag:
                    yield (end := close())
                    closed = end[1]
            else:
                while stack and tag in _CLOSED_BY_NEXT.get(stack[-1], ()):
                    yield close()
                names = " ".join("".join(x[1:]) for x in _NAMES.findall(m["attrs"])).lower() if m["attrs"] else ""
                stack.append(tag)
                unclosed[tag] += 1
                kind = (tag + " " + re.sub(r"\d+", "0", names)).strip()
                yield ("open" if len(stack) <= DEEPEST else "edge"), kind
                if tag in _EMPTY:
                    yield close()
    while stack:
        yield close()


def skeleton(page: str) -> list:
    """The wrapper of a single page."""
    root = ["", False, False, "", 0, 0, []]
    path = [root]
    for event, value in read_page(page):
        top = path[-1]
        if event == "open":
            path.append([value, False, False, "", 0, 0, []])
            top[PARTS].append(path[-1])
        elif event == "close":
            _finish(path.pop())
        elif event in ("text", "link") and not value.isspace():
            top[TEXT] = top[TEXT] or xxhash.xxh3_128()
            top[TEXT].update(value.encode())
            top[CHARS] += len(value)
            top[LINKED] += len(value) * (event == "link")
    _finish(root)
    return root


def _finish(part: list) -> None:
    part[TEXT] = part[TEXT] and part[TEXT].hexdigest()
    part[PARTS] = fold(part[PARTS])


def fold(parts: list) -> list:
    """Neighbouring groups of the same one to three kinds become one repeated group."""
    for size in (1, 2, 3):
        out: list = []
        i = 0
        while i < len(parts):
            group = parts[i : i + size]
            before = out[-size:]
            if len(group) == len(before) == size and all(a[KIND] == b[KIND] for a, b in zip(before, group)):
                out[-size:] = [align(a, b, repeated=True) for a, b in zip(before, group)]
                i += size
            else:
                out.append(parts[i])
                i += 1
        parts = out
    return parts


def align(a: list, b: list, repeated: bool = False) -> list:
    """The wrapper that fits whatever ``a`` or ``b`` fits; both are of the same kind."""
    text = a[TEXT] if a[TEXT] == b[TEXT] else None
    out = [a[KIND], a[OPTIONAL] or b[OPTIONAL], repeated or a[REPEATED] or b[REPEATED], text]
    out += [a[CHARS] + b[CHARS], a[LINKED] + b[LINKED]]
    left, right = a[PARTS], b[PARTS]
    kinds = [p[KIND] for p in left], [p[KIND] for p in right]
    if kinds[0] == kinds[1]:
        return [*out, [align(x, y) for x, y in zip(left, right)]]
    parts = []
    for same, i, j, k, n in SequenceMatcher(None, *kinds, autojunk=False).get_opcodes():
        if same == "equal":
            parts += [align(x, y) for x, y in zip(left[i:j], right[k:n])]
        else:
            parts += [[p[KIND], True, *p[REPEATED:]] for p in left[i:j] + right[k:n]]
    return [*out, fold(parts)]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper, n)`` from all rows of ``pages(host, html)``; ``n`` counts the host's pages."""
    kinds = "host string, wrapper string, n long"
    parts = pages.select("host", "html").mapInArrow(_align_pages, kinds)
    parts = parts.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(GROUPS)))
    some = parts.groupBy("host", "part").applyInArrow(_align_wrappers, kinds)
    return some.groupBy("host").applyInArrow(_align_wrappers, kinds)


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, tuple[list, int]] = {}
    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = skeleton(page.as_py() or "")
            wrapper, n = held.get(host, (None, 0))
            held[host] = (align(wrapper, own) if wrapper else own, n + 1)
        if len(held) > MOST_HELD:
            yield _as_batch(held)
            held = {}
    yield _as_batch(held)


def _align_wrappers(table: pa.Table) -> pa.Table:
    table = table.sort_by("wrapper")
    merged, total = None, 0
    for text, n in zip(table.column("wrapper").to_pylist(), table.column("n").to_pylist()):
        own = json.loads(text)
        merged, total = align(merged, own) if merged else own, total + n
    return pa.Table.from_batches([_as_batch({table.column("host")[0].as_py(): (merged, total)})])


def _as_batch(held: dict[str, tuple[list, int]]) -> pa.RecordBatch:
    columns = [list(held), [json.dumps(w) for w, _ in held.values()], [n for _, n in held.values()]]
    types = [pa.string(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["host", "wrapper", "n"])


def _is_aside(kind: str) -> bool:
    tag, _, names = kind.partition(" ")
    return tag in _ASIDE_TAGS or (tag not in _NEVER_ASIDE and not _ASIDE_NAMES.isdisjoint(names.replace("_", "-").split()))


def _is_main(kind: str) -> bool:
    tag, _, names = kind.partition(" ")
    return tag in ("article", "main") or "main" in names.split() or "article" in names.split()


def main_parts(wrapper: str, alone: bool) -> tuple:
    """Where the wrapper has main text: ``(keep own text, {kind: part})`` for each element.

    ``alone`` tells that the host has a single page, of which no text is known to recur.
    """
    root = json.loads(wrapper)

    def has_main(part: list) -> bool:
        return not _is_aside(part[KIND]) and (_is_main(part[KIND]) or any(map(has_main, part[PARTS])))

    marked = has_main(root)

    def mark(part: list, inside: bool) -> tuple:
        if _is_aside(part[KIND]) or (part[KIND].startswith("header") and not inside):
            return False, {}
        inside = inside or _is_main(part[KIND])
        # Without a main element: running text that is not the same on each page.
        own = inside if marked else 2 * part[LINKED] <= part[CHARS] and (alone or part[TEXT] is None)
        parts: dict = {}
        for p in part[PARTS]:
            found = mark(p, inside)
            if p[KIND] in parts:
                found = (parts[p[KIND]][0] or found[0], {**parts[p[KIND]][1], **found[1]})
            parts[p[KIND]] = found
        return own, parts

    return mark(root, False)


def main_text(page: str, parts: tuple) -> str:
    """The text of the page in the wrapper's main ``parts``: blocks joined by a blank line, white space inside a block as one space."""
    blocks: list[str] = []
    held: list[str] = []
    path = [parts]
    for event, value in read_page(page):
        if event in ("open", "close", "edge"):
            blocks.append("".join(held))
            held = []
            if event == "open":
                path.append(path[-1][1].get(value, (False, {})))
            elif event == "close":
                path.pop()
        elif path[-1][0]:
            held.append(value or " ")
    blocks.append("".join(held))
    return "\n\n".join(text for block in blocks if (text := " ".join(html.unescape(block).split())))


def extract_main_text(pages: DataFrame, host: str = "host") -> DataFrame:
    """Add ``text`` and ``n_chars`` to ``pages(host, html, ...)``; a null page has an empty text.

    Pages without a host share one wrapper.  Columns of the added names are
    replaced.
    """
    pages = pages.drop("text", "n_chars")
    keyed = pages.withColumn("__host", F.coalesce(host, F.lit("")))
    wrappers = infer_wrappers(keyed.select(F.col("__host").alias("host"), "html")).withColumnRenamed("host", "__host")
    wrappers = wrappers.select("__host", "n", F.struct("wrapper", (F.col("n") == 1).alias("alone")).alias("__wrapper"))
    joined = skew_safe_join(keyed.withColumnRenamed("n", "__n"), wrappers, ["__host"], "n", F.col("html"), MOST_BROADCAST)
    joined = joined.withColumnRenamed("__n", "n")
    text = joined.withColumn("text", _main_texts("html", "__wrapper.wrapper", "__wrapper.alone")).select(*pages.columns, "text")
    return text.withColumn("n_chars", F.char_length("text").cast("long"))


@F.arrow_udf(T.StringType())
def _main_texts(pages: pa.Array, wrappers: pa.Array, alone: pa.Array) -> pa.Array:
    texts, known = [], {}
    for page, wrapper, single in zip(pages, wrappers.to_pylist(), alone.to_pylist()):
        if wrapper not in known:
            known[wrapper] = main_parts(wrapper, single)
        texts.append(main_text(page.as_py() or "", known[wrapper]))
    return pa.array(texts, pa.string())
