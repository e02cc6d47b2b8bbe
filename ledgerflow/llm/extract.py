"""Main text of web pages, chosen by tag-path ratios.

All text of a page is grouped by its tag path, the chain of elements from the root down
to it. Article paragraphs share a path with much text and punctuation; menus and notices
have paths with many short, linked pieces. Each path gets the text length and the
punctuation of its blocks, both taken by the number of blocks and smoothed over the paths
that lie in the same element (so that a heading follows its paragraphs). Where a page has
``article`` elements (or else a ``main``), the one whose blocks have the highest scores is the
content, and nothing else. Otherwise the best path tells which element holds the content.
Everything in that element belongs to the article, however short: list items, table cells and a
nested headline take the score of the element around them. Elsewhere the fused score decides whole paths.

Elements whose names say that they hold comments, notices and the like are left out, unless
the content itself turns out to be in them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_corpus, whole

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.I | re.S)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr img input link meta param source track br wbr".split())
#: Elements that never hold the article.
ASIDE = frozenset("nav footer aside form menu dialog button select head".split())
#: Names in class, id or role that suggest the same, and words that may stand beside them. A name with any
#: other word says nothing: "cookie-bar" and "related-posts" do, "no-sidebar" and "comments-open" don't.
ASIDE_WORDS = (r"(?:ads?|advert[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|nav[a-z]*|menu[a-z]*|breadcrumbs?|footer|side-?bar|cookies?|"
               r"consent|notices?|newsletter|subscribe|comments?|respond|replies|disqus[a-z]*|related|share|sharing|social|login|popup|modal)")
BESIDE = (r"(?:area|bar|block|body|bottom|box|buttons?|container|content|form|inner|items?|left|links?|list|message|page|posts?|primary|"
          r"readers?|right|secondary|section|signup|site|slot|text|thread|top|unit|user|widgets?|wrap(?:per)?|[0-9]+)")
ASIDE_NAMES = re.compile(rf"(?:{BESIDE}[-_])*{ASIDE_WORDS}(?:[-_](?:{ASIDE_WORDS}|{BESIDE}))*|(?:site[-_])?header", re.I)
HEADING = re.compile(r"h[1-6]")
NAMES = re.compile(
    r"(?:(?:^|[-_])(?:ads?|advert[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|nav[a-z]*|menu[a-z]*|breadcrumbs?|header|footer|side-?bar|cookie[a-z]*|"
    r"consent|notices?|newsletter|subscribe|comments?|respond|replies|disqus[a-z]*|related|share|social|login|popup|modal)(?=[-_]|$))+",
    re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、]").findall


def _mark(name: str, attributes: str, path: tuple[str, ...]) -> str:
    """The mark "-" for an element that never holds the article, "~" for one whose names suggest so, else nothing."""
    if name in ASIDE:
        return "-"
    if name in ("html", "body", "article", "main") or HEADING.fullmatch(name):
        return ""
    if name == "header":  # inside an article it holds the heading, elsewhere mostly the site's name
        return "" if "article" in path or "main" in path else "~"
    names = " ".join(x.strip("\"'") for x in NAMES.findall(attributes)).split()
    return "~" if any(map(ASIDE_NAMES.fullmatch, names)) else ""


def blocks(html: str) -> list[tuple[tuple[str, ...], str, int, tuple[int, ...]]]:
    """Text blocks in page order outside of menus and the like.

    Each has its tag path, text, characters in links, and the numbers of the elements on its path.
    Elements that only their names make suspicious start with "~" in the path.
    """
    out: list[tuple[tuple[str, ...], str, int, tuple[int, ...]]] = []
    path: list[str] = []
    numbers: list[int] = []
    hidden, parts, linked, in_link, at = 0, [], 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text and not hidden:
            out.append((tuple(path), text, linked, tuple(numbers)))
        parts.clear()
        linked = 0

    for tag in MARKUP.finditer(html):
        if tag.start() > at:
            parts.append(html[at:tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            in_link = name == "a" and not tag[2] if name == "a" else in_link
            if name == "br":
                parts.append(" ")
            continue
        close()
        if tag[2]:
            if name in path or f"-{name}" in path or f"~{name}" in path:
                while path:
                    last = path.pop()
                    numbers.pop()
                    hidden -= last[0] == "-"
                    if last.lstrip("-~") == name:
                        break
        elif name not in EMPTY and not tag[4].endswith("/"):
            if path and path[-1] == name and name in ("p", "li", "dt", "dd", "td", "tr", "option"):
                path.pop()  # its end tag may be left out
                numbers.pop()
            mark = _mark(name, tag[4], tuple(path))
            hidden += mark == "-"
            path.append(mark + name)
            numbers.append(at)
    parts.append(html[at:])
    close()
    return out


def _named_content(found: list, scores: dict) -> int | None:
    """The number of the ``article``, or else the ``main``, whose blocks score highest by path and length."""
    for name in ("article", "main"):
        total: dict[int, float] = defaultdict(float)
        for path, text, _, numbers in found:
            if name in path:
                total[numbers[path.index(name)]] += (scores[path] + 1) * len(text)
        if total:
            return max(total, key=total.get)
    return None


def _container(best: list[tuple[int, ...]]) -> int | None:
    """The innermost element that all blocks of the best path share."""
    shared = [one[0] for one in zip(*(numbers[:-1] for numbers in best)) if len(set(one)) == 1]
    return shared[-1] if shared else None


def _heads(path: tuple[str, ...], numbers: tuple[int, ...], held: int | None) -> bool:
    """Whether a block is in a header that lies in the element ``held``, and in nothing else suspicious."""
    return [name for name in path if name[0] == "~"] == ["~header"] and held in numbers[:path.index("~header")]


def _suspicious(path: tuple[str, ...]) -> bool:
    return any(name[0] == "~" for name in path)


def _path_scores(found: list[tuple[tuple[str, ...], str, int, tuple[int, ...]]]) -> tuple[dict, dict]:
    """The fused score of each tag path, and its sums: blocks, characters, punctuation, characters in links."""
    size: dict[tuple, list[float]] = defaultdict(lambda: [0, 0, 0, 0])
    for path, text, linked, _ in found:
        for key in (path, path[:-1] + ("*",)):  # the path, and all paths in the same element
            for k, value in enumerate((1, len(text), len(PUNCTUATION(text)), linked)):
                size[key][k] += value

    def score(key: tuple) -> float:
        n, length, marks, linked = size[key]
        return length / n * (1 + marks / n) * max(0.0, 1 - linked / length)

    return {path: (score(path) + score(path[:-1] + ("*",))) / 2 for path in {x[0] for x in found}}, size


def _without_asides(found: list[tuple[tuple[str, ...], str, int, tuple[int, ...]]]) -> list:
    """The blocks outside of elements with suspicious names.

    If no ``article`` or ``main`` is left outside of them, the one with most text of the best path
    stays too, provided that it has most of the page's text: long comments don't take the place
    of a short article.
    """
    plain = [x for x in found if not _suspicious(x[0])]
    if len(plain) == len(found) or any("article" in x[0] or "main" in x[0] for x in plain):
        return plain
    scores, _ = _path_scores(found)
    best = max(scores, key=scores.get)
    held: dict[tuple[int, ...], int] = defaultdict(int)
    for path, text, _, numbers in found:
        if path == best:
            held[tuple(n for name, n in zip(path, numbers) if name[0] == "~")] += len(text)
    opened = max(held, key=held.get)
    shown = [x for x in found if all(name[0] != "~" or n in opened for name, n in zip(x[0], x[3]))]
    size = [sum(len(text) - linked for _, text, linked, _ in part) for part in (plain, shown)]
    return shown if size[1] > 2 * size[0] else plain


def main_text(html: str, share: float = 0.1) -> str:
    """The article of a page, one block a line.

    Of a page with an ``article`` or ``main`` all of it stays, and nothing else. Elsewhere all blocks of
    the content element stay that are not mostly links, with those of a header in it; of other
    paths those under ``share`` of the best score are left out.
    """
    every = blocks(html)
    found = _without_asides(every)
    scores, size = _path_scores(found)
    content = _named_content(found, scores)
    if content is not None:
        return "\n".join(text for _, text, _, numbers in found if content in numbers)
    top = max(scores.values(), default=0)
    if top <= 0:
        return ""
    first = next(path for path, *_ in found if scores[path] == top)
    held = _container([numbers for path, _, _, numbers in found if path == first])

    shown = {numbers for *_, numbers in found}

    def stays(path: tuple[str, ...], numbers: tuple[int, ...]) -> bool:
        if numbers not in shown:
            return _heads(path, numbers, held)
        return held in numbers and 2 * size[path][3] <= size[path][1] or scores[path] >= share * top

    return "\n".join(text for path, text, _, numbers in every if stays(path, numbers))


def extract(html: str | Column) -> Column:
    """The main text of each whole page; null, empty or text-free pages give an empty text."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text).astype(object)

    return run(whole(html))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_corpus(spark, root, "pages").select("page_id", "url", extract("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
