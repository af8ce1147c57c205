"""The main text of web pages: the article without what surrounds it.

Pages of one host are built alike, so they are judged together. Each page scores its containers by how much of its
plain text they hold, and votes for the best one. A container is named by its generalised path: the tags and classes from
the body down, without digits. All votes of a host are counted, and each page is then extracted again from the
path with the most votes that it has. So a page whose own text wouldn't tell the article from a notice is
extracted like its neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import saved
from .urls import host

# A comment, a declaration, or a tag with its attributes. What the page breaks off in ends there.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|</[^a-z>][^>]*(?:>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)""", re.I | re.S | re.X)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s"']+)))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike
    strong sub sup time tt u var wbr""".split())
# Blocks of text, lists and what every page has: parts of a container, and not containers themselves.
NO_CONTAINERS = frozenset("html head body p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption table caption thead tbody tfoot tr th hr".split())
# Elements that a start tag closes where the page leaves their end tags out.
CLOSED_BY = {tag: frozenset(closed.split()) for tag, closed in {
    "li": "p li", "dt": "p dt dd", "dd": "p dt dd", "tr": "p td th tr", "td": "p td th", "th": "p td th", "option": "option",
    **dict.fromkeys("""address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
        header hr main menu nav ol p pre section table ul""".split(), "p")}.items()}
# Elements that are skipped up to their end tag. Only the first two go on to the end of a page that lacks it.
SKIPPED = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in
           "script style title textarea noscript iframe template svg math object select button".split()}

SURROUNDINGS = frozenset("nav footer aside dialog menu".split())
SURROUNDING_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
# Words in classes and ids of what surrounds an article.
SURROUNDING_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar aside widget widgets header masthead footer
    comment comments disqus respond reply replies cookie cookies consent gdpr notice notices popup modal overlay
    newsletter subscribe subscription signup login share sharing social related recommended recommendations toolbar search""".split())


class Container(NamedTuple):
    path: int  # digest of its generalised path
    parent: int


class Block(NamedTuple):
    """A stretch of text without a break."""
    text: str
    plain: int  # characters outside links
    container: int
    headline: bool


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(text)}


def _surrounds(tag: str, has: dict[str, str], in_article: bool) -> bool:
    return (tag in SURROUNDINGS or (tag == "header" and not in_article) or "hidden" in has or has.get("aria-hidden", "").lower() == "true"
            or has.get("role", "").lower() in SURROUNDING_ROLES or re.search(r"display\s*:\s*none", has.get("style", ""), re.I) is not None)


def read(page: str) -> tuple[list[Block], list[Container]]:
    """The blocks of text that don't belong to surroundings, and all containers, outer ones first. An article is
    one container, whatever it is divided into.

    Forms and elements named like surroundings count as such unless they hold the headline or the main element: some
    pages are one large form, or name their layout by its sidebar."""
    containers = [Container(0, 0)]
    guesses = [[False, 0]]  # whether an element is taken for surroundings by its name, and the guess around it
    blocks: list[tuple[Block, int]] = []
    stack = [("", 0, 0, False, "")]  # tag, container, guess, surroundings for sure, and whether in an article or main element
    opened: Counter[str] = Counter()
    endless: set[str] = set()  # skipped elements that have no end tag from here on
    parts: list[str] = []
    plain, link, title, at = 0, 0, "", 0  # link: how deep the stack was when the open link began

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        tag, container, guess, surroundings, _ = stack[-1]
        if text and not surroundings:
            headline = tag == "h1" and title != "" and (text.startswith(title) or title.startswith(text))
            blocks.append((Block(text, plain, container, headline), guess))
        parts.clear()

    def close() -> str:
        tag = stack.pop()[0]
        opened[tag] -= 1
        return tag

    while (found := MARKUP.search(page, at)) is not None:
        if found.start() > at:
            parts.append(html.unescape(page[at:found.start()]))
            plain += 0 if link else len(parts[-1].strip())
        at, tag = found.end(), (found["tag"] or "").lower()
        if tag in SKIPPED:
            end = None if found["end"] or tag in endless else SKIPPED[tag].search(page, at)
            if end:
                if tag == "title" and not title:
                    title = " ".join(html.unescape(page[at:end.start()]).split())
                at = end.start()
            elif not found["end"]:
                endless.add(tag)
                at = len(page) if tag in ("script", "style") else at
        elif tag == "a":
            link = 0 if found["end"] else len(stack)
        elif tag == "br":
            parts.append(" ")
        elif tag and tag not in INLINE:
            end_block()
            plain = 0
            if found["end"]:
                while opened[tag] and close() != tag:
                    pass
            else:
                while stack[-1][0] in CLOSED_BY.get(tag, ()):
                    close()
            if not found["end"] and tag not in VOID:
                _, container, guess, surroundings, within = stack[-1]
                has = _attributes(found["attributes"])
                names = has.get("class", "").lower()
                if tag not in NO_CONTAINERS and within != "article":
                    step = " ".join([tag, *sorted({re.sub(r"\d+", "", n) for n in names.split()})])
                    containers.append(Container(xxhash.xxh64_intdigest(step, containers[container].path) >> 1, container))
                    container = len(containers) - 1
                if tag in ("h1", "main"):
                    above = guess
                    while guesses[above][0]:
                        guesses[above][0] = False
                        above = guesses[above][1]
                elif tag == "form" or (tag not in ("html", "body") and not SURROUNDING_WORDS.isdisjoint(
                        re.findall("[a-z]+", f"{names} {has.get('id', '').lower()}"))):
                    guesses.append([True, guess])
                    guess = len(guesses) - 1
                surroundings = surroundings or _surrounds(tag, has, within != "")
                stack.append((tag, container, guess, surroundings, tag if tag in ("article", "main") and within != "article" else within))
                opened[tag] += 1
            link = link if link <= len(stack) else 0
    parts.append(html.unescape(page[at:]))
    plain += 0 if link else len(parts[-1].strip())
    end_block()
    for guess in guesses[1:]:
        guess[0] = guess[0] or guesses[guess[1]][0]
    return [block for block, guess in blocks if not guesses[guess][0]], containers


def best_container(blocks: list[Block], containers: list[Container], least: float) -> int | None:
    """The path of the smallest container with at least the share ``least`` of a page's plain text."""
    held = [0] * len(containers)
    for block in blocks:
        held[block.container] += block.plain
    for i in range(len(containers) - 1, 0, -1):
        held[containers[i].parent] += held[i]
    of_path: dict[int, int] = {}
    for container, plain in zip(containers, held, strict=True):
        of_path[container.path] = of_path.get(container.path, 0) + plain
    enough = [path for path, plain in of_path.items() if plain >= least * held[0]]
    return enough[-1] if held[0] else None


def main_text(page: str, winning: list[int], least: float) -> str:
    """The blocks on the first of the ``winning`` paths that has text on this page, else in its own best container."""
    blocks, containers = read(page)
    for path in [*winning, best_container(blocks, containers, least), 0]:
        inside = [False] * len(containers)
        for i, container in enumerate(containers):
            inside[i] = container.path == path or inside[container.parent]
        if any(inside[b.container] for b in blocks):
            return "\n".join(b.text for b in blocks if inside[b.container] or b.headline)
    return ""


def main_texts(pages: DataFrame, least: float = 0.8, broadcast_bytes: int = 32 << 20) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    The text holds the blocks of the article in page order, one a line, with character references decoded and
    white space turned into single spaces. A page votes for the smallest container that has at least the share
    ``least`` of its text outside links and surroundings. A path counts for a host with two votes and a twentieth of
    all; pages that have none of their host's paths, or no host, are extracted by their own vote.

    Null and empty pages, and those with nothing but surroundings, have an empty text. Broken markup is read as
    browsers do: open tags, comments and scripts go on to the end of the page. Time and memory grow with a page's
    length, however it is nested. Repeated rows are each extracted, and vote each. The table of winning
    paths is broadcast up to ``broadcast_bytes``; a larger one is joined by host."""
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([best_container(*read(page), least) for page in batch], dtype="Int64")

    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch, winning in batches:
            yield pd.Series([main_text(page, [] if paths is None else list(paths), least) for page, paths in zip(batch, winning, strict=True)],
                            dtype=object)

    rows = pages.select("page_id", "url", host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    votes = rows.where("host <> ''").select("host", F.pandas_udf(vote, "long")("html").alias("path")).where("path IS NOT NULL")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes")).withColumn("all", F.sum("votes").over(Window.partitionBy("host")))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path")))  # 20 at most
    winning = saved(counted.where("votes > 1 AND votes * 20 >= all").groupBy("host").agg(ranked["path"].alias("paths")))
    size = winning.agg(F.sum(F.octet_length("host") + 8 * F.size("paths") + 64)).first()[0] or 0
    known = rows.join(F.broadcast(winning) if size <= broadcast_bytes else winning, "host", "left")
    return known.select("page_id", "url", F.pandas_udf(extract, "string")("html", "paths").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
