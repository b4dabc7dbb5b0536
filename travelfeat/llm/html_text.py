"""Main text of web pages by container paths that the pages of a host agree on.

Pages of one host share templates. Each page scores its own containers and
votes for the best one. A path (tags with their classes and ids) is rated by
how often it is the best of the pages that have it, so neither a rare template
nor a container around several templates gains or loses by its number of
pages. A page's text comes from its container with the best rating and score
together: one odd page can't mislead its host, and a short page profits from
the others.
"""

from __future__ import annotations

import heapq
import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelfeat.llm.storage import staged

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>",
    re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# The content of these is not markup.
_RAW = frozenset("script style textarea title noscript template iframe noframes xmp".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article body div main section td".split())
_NEVER = frozenset("nav footer aside form button select dialog menu head svg canvas object audio video template noscript".split())
# An open element of the first kind ends where one of the second begins.
_ENDS = {"p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                        "header hr main menu nav ol p pre section table ul".split()),
         "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
         "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
         "option": frozenset(["option"])}
_ENDED_BY = {tag: [e for e, tags in _ENDS.items() if tag in tags] for tag in frozenset().union(*_ENDS.values())}
_BOILERPLATE = re.compile(
    r"^(?:ads?|adverts?|advertisements?|advertising|adsense|banners?|breadcrumbs?|comments?|commentlist|respond|disqus|"
    r"consent|cookies?|gdpr|footer|header|masthead|menus?|nav|navbar|navigation|newsletter|notices?|alerts?|pager|"
    r"pagination|popups?|modal|promos?|promotions?|recommended|related|replies|reply|search|share|sharing|sidebars?|"
    r"sidenav|skip|social|sponsors?|sponsored|subscribe|subscription|toolbar|widgets?|complementary|contentinfo|"
    r"dialog|hidden)$")
# Beside one of these a word of the list says what the page has, not what the element is: "with-sidebar".
_STATES = frozenset("with without no has hide show open closed on off enabled disabled".split())
_READERS = re.compile(r"^(?:comments?|commentlist|respond|disqus|replies|reply)$")
_CONTENT = re.compile(r"^(?:article|body|content|entry|main|post|story|text)$")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SPACE = re.compile(r"\s+")

# What a page's own scores count beside the rating of its host, which is 0 to 1.
OWN_SHARE = 0.3
# Containers that a path names, the innermost ones.
PATH_STEPS = 12
# Names and paths that fewer of a host's pages have don't count as its own.
LEAST_SHARE = 0.01


@dataclass
class Element:
    tag: str
    container: int = 0  # the innermost container around its text
    doubt: int = 0  # the innermost element around it that may be no part of the article
    left_out: bool = False
    inside: bool = False  # whether it is an article, or in one


@dataclass
class Outline:
    """A page's containers and text blocks in order. Number 0 stands for no container, or no doubt."""
    paths: list[str] = field(default_factory=lambda: [""])
    around: list[int] = field(default_factory=lambda: [0])
    doubts: list[int] = field(default_factory=lambda: [0])  # for each doubted element the one around it
    blocks: list[tuple[int, int, str, int]] = field(default_factory=list)  # container, doubt, text, characters in links


def _attributes(text: str) -> tuple[str, bool]:
    """The element's class, id and role as words; whether it is hidden."""
    names, hidden = [], False
    for name, value in _NAMES.findall(text):
        name, value = name.lower(), value.strip("\"'")
        if name in ("hidden", "aria-hidden"):
            hidden |= name == "hidden" or value.lower() == "true"
        else:
            names.append(value)
    return " ".join(names), hidden


def _boilerplate(tag: str, names: str, hidden: bool, inside: bool) -> str:
    """``no`` if an element may be part of an article, ``yes`` if it is none, else ``maybe``.

    A header inside an article belongs to it. A name that has other words
    beside one of the list leaves a doubt, unless it is about comments.
    """
    if hidden or tag in _NEVER or (tag == "header" and not inside):
        return "yes"
    if tag in ("body", "html", "main", "article"):
        return "no"
    found = "no"
    for name in names.split():
        words = [w.lower() for w in _WORDS.findall(name)]
        listed = [w for w in words if _BOILERPLATE.match(w)]
        if not listed or not _STATES.isdisjoint(words) or inside and words == ["header"]:
            continue
        if inside or len(listed) == len(words) or any(map(_READERS.match, listed)):
            return "yes"
        found = "maybe"
    return found


def outline(page: str | None) -> Outline:
    """The page's text blocks and the containers around them, without boilerplate elements and what they hold.

    A doubted element stays if it holds most of the text outside links.
    """
    page = page or ""
    found, open_elements, counts = Outline(), [Element("")], defaultdict(int)
    pieces: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(pieces))).strip() if pieces else ""
        pieces.clear()
        if text:
            found.blocks.append((open_elements[-1].container, open_elements[-1].doubt, text, min(linked, len(text))))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not open_elements[-1].left_out:
            pieces.append(text)
            if any(e.tag == "a" for e in open_elements[-4:]):
                linked += len(text)

    def close(depth: int) -> None:
        for element in open_elements[depth:]:
            counts[element.tag] -= 1
        del open_elements[depth:]

    while match := _TOKEN.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        closing, tag, rest = (match[1], match[2], match[3]) if match[2] else (match[4], match[5], match[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            end_block()
        if closing:
            if counts[tag]:
                depth = len(open_elements) - 1
                # A stray end tag of an inline element doesn't close the block around it.
                while open_elements[depth].tag != tag and (tag not in _INLINE or open_elements[depth].tag in _INLINE):
                    depth -= 1
                if open_elements[depth].tag == tag:
                    close(depth)
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in _VOID or rest.endswith("/") and tag not in _CONTAINERS:
            continue
        if any(counts[ended] for ended in _ENDED_BY.get(tag, ())):
            k = len(open_elements) - 1
            while open_elements[k].tag in _INLINE:
                k -= 1
            if tag in _ENDS.get(open_elements[k].tag, ()):
                close(k)
        above = open_elements[-1]
        names, hidden = _attributes(rest) if rest else ("", False)
        boilerplate = "yes" if above.left_out else _boilerplate(tag, names, hidden, above.inside)
        element = Element(tag, above.container, above.doubt, boilerplate == "yes", above.inside or tag in ("article", "main"))
        if tag in _CONTAINERS and not element.left_out:
            classes = ".".join(sorted({re.sub(r"[\d.>]+", "", n) for n in names.split()} - {""}))
            steps = found.paths[above.container].split(">")[1 - PATH_STEPS:]
            element.container = len(found.paths)
            found.paths.append(">".join([*steps, tag + f".{classes}" * bool(classes)]))
            found.around.append(above.container)
        if boilerplate == "maybe":
            element.doubt = len(found.doubts)
            found.doubts.append(above.doubt)
        open_elements.append(element)
        counts[tag] += 1
    add(page[at:])
    end_block()
    if len(found.doubts) > 1:
        _settle_doubts(found)
    return found


def _settle_doubts(found: Outline) -> None:
    """Drop the blocks of doubted elements that hold half of the page's text or less."""
    held = [0] * len(found.doubts)
    for _, doubt, text, linked in found.blocks:
        held[doubt] += max(0, len(text) - 2 * linked)
    for doubt in range(len(held) - 1, 0, -1):  # inner elements have higher numbers
        held[found.doubts[doubt]] += held[doubt]
    dropped = [False] * len(held)
    for doubt in range(1, len(held)):
        dropped[doubt] = dropped[found.doubts[doubt]] or 2 * held[doubt] <= held[0]
    found.blocks = [block for block in found.blocks if not dropped[block[1]]]


def score_containers(found: Outline) -> dict[str, float]:
    """How much each container around a page's blocks looks like the article; the best one has 1.

    A block counts by its characters outside links, in full for the
    container right around it and less for each one further out. Containers
    that are named like an article count more.
    """
    held: dict[int, float] = defaultdict(float)
    for container, _, text, linked in found.blocks:
        held[container] += max(0, len(text) - 2 * linked)
    scores: dict[str, float] = defaultdict(float)
    waiting = [-container for container in held]
    heapq.heapify(waiting)  # inner containers have higher numbers
    while waiting:
        container = -heapq.heappop(waiting)
        path = found.paths[container]
        last = path.rpartition(">")[2].lower()
        named = any(map(_CONTENT.match, re.findall(r"[a-z]+", last))) and not last.startswith("body")
        scores[path] += held[container] * (1.6 if named else 1)
        if around := found.around[container]:
            if around not in held:
                heapq.heappush(waiting, -around)
            held[around] += 0.7 * held[container]
    best = max(scores.values(), default=0) or 1
    return {path: score / best for path, score in scores.items()}


def shared_path(path: str, names: set[str]) -> str:
    """``path`` with only those classes and ids that are in ``names``."""
    steps = (step.split(".") for step in path.split(">"))
    return ">".join(".".join([tag, *(n for n in own if n in names)]) for tag, *own in steps)


def extract(page: str | None, names: set[str], ratings: dict[str, float]) -> str:
    """Text inside the page's best container, by the host's ``ratings`` of shared paths and the page's own scores."""
    found = outline(page)
    values = {path: ratings.get(shared_path(path, names), 0) + OWN_SHARE * score
              for path, score in score_containers(found).items()}
    best = max(values, key=values.get, default=None)
    if best is None or not values[best]:
        return " ".join(text for _, _, text, _ in found.blocks)
    inside: list[bool] = []
    for path, around in zip(found.paths, found.around):
        inside.append(path == best or bool(around) and inside[around])
    return " ".join(text for container, _, text, _ in found.blocks if inside[container])


def _common(counted: DataFrame, hosts: DataFrame) -> DataFrame:
    """What several pages of a host have, and at least ``LEAST_SHARE`` of them: few for each host, as pages have few each."""
    return counted.join(hosts, "host").where((F.col("pages") > 1) & (F.col("pages") >= LEAST_SHARE * F.col("all_pages")))


def host_ratings(rows: DataFrame) -> DataFrame:
    """For each ``host`` of ``rows`` (with ``html``) the ``names`` that its pages share, and ``paths`` with their ``ratings``."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0])
            for host, text in zip(batch["host"], batch["html"]):
                scores = score_containers(outline(text))
                best = max(scores, key=scores.get, default=None)
                for path, score in scores.items():
                    votes[host, path][0] += path == best and score > 0
                    votes[host, path][1] += 1
            yield pd.DataFrame([(*k, *v) for k, v in votes.items()], columns=["host", "path", "best", "pages"])

    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["path"] = [shared_path(path, set() if names is None else set(names))
                             for path, names in zip(batch["path"], batch["names"])]
            yield batch[["host", "path", "best", "pages"]]

    def summed(votes: DataFrame) -> DataFrame:
        return votes.groupBy("host", "path").agg(F.sum("best").alias("best"), F.sum("pages").alias("pages"))

    kind = "host string, path string, best long, pages long"
    votes = staged(summed(rows.select("host", "html").mapInPandas(vote, kind)), "page-votes")
    named = (votes.select("host", "pages", F.explode(F.split(F.substring_index("path", ">", -1), r"\.")).alias("name"))
             .groupBy("host", "name").agg(F.sum("pages").alias("pages")))
    hosts = rows.groupBy("host").agg(F.count("*").alias("all_pages"))
    names = _common(named, hosts).groupBy("host").agg(F.collect_list("name").alias("names"))
    shared = summed(votes.join(names, "host", "left").mapInPandas(share, kind))
    # A path that is never the best has no say, whether it is listed or not.
    return (_common(shared.where("best > 0"), hosts).groupBy("host")
            .agg(F.collect_list(F.struct("path", (F.col("best") / F.col("pages")).alias("rating"))).alias("rated"))
            .join(names, "host", "left")
            .select("host", "names", F.col("rated.path").alias("paths"), F.col("rated.rating").alias("ratings")))


def extract_pages(pages: DataFrame, page: str = "page_id", url: str = "url", html_column: str = "html") -> DataFrame:
    """``page``, ``url``, ``text`` and ``n_chars`` of every row.

    Each page has one vote, so long pages don't outvote others. Pages without
    a host vote together. Classes and ids that hardly any page of the host has,
    such as a title, don't set its paths apart; for templates as rare as that
    the page's own scores decide. A null or empty page has an empty text.
    Repeated rows stay.
    """
    page_type = pages.schema[page].dataType.simpleString()
    rows = pages.select(F.col(f"`{page}`").alias("page"), F.col(f"`{url}`").alias("url"),
                        F.col(f"`{html_column}`").alias("html"),
                        F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)),
                                   F.lit("")).alias("host"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [extract(text, set() if names is None else set(names), {} if paths is None else dict(zip(paths, ratings)))
                     for text, names, paths, ratings in zip(batch["html"], batch["names"], batch["paths"], batch["ratings"])]
            yield pd.DataFrame({"page": batch["page"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    # Written first, the ratings have a known size: few hosts are then sent to all tasks, and pages needn't gather by host.
    ratings = staged(host_ratings(rows), "host-ratings")
    return (rows.join(ratings, "host", "left").select("page", "url", "html", "names", "paths", "ratings")
            .mapInPandas(read, f"page {page_type}, url string, text string, n_chars long")
            .withColumnRenamed("page", page).withColumnRenamed("url", url))
