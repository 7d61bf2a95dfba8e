"""Main text of web pages by the style tree of their site.

The element trees of all pages of a host are merged: elements with the same path of
tags, classes and ids are one branch of the site's tree; plain sections without a name
are told apart by their order. The tree gathers for each branch how much its layout and
content differ between pages, how much text it holds beside its neighbours, and how much
of that is links. Menus, headers, adverts and footers show in these figures, whatever
they are called; names such as ``nav`` or ``class="comments"`` decide only where they
don't. Each page then loses its unimportant branches, and what is left is its main text.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.sources.tables import read_table

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*)>""",
    re.S | re.I,
)
STYLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NUMBER = re.compile(r"\d+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: An open element of these ends where another begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: End tags and new siblings reach no further than the nearest of these.
SCOPES = frozenset("article aside body div dl fieldset footer form header html main nav ol section table td th ul".split())
#: Elements left out with all they hold, if they are closed.
HIDDEN_TAGS = frozenset("iframe noscript select svg template".split())
HIDDEN = re.compile(rf"<(/?)({'|'.join(sorted(HIDDEN_TAGS))})\b[^>]*>", re.I)
#: A select or svg without an end tag ends before the first of these.
PAGE_TAG = re.compile(rf"</?(?:{'|'.join(sorted(SCOPES | INLINE))}|p|h[1-6]|li|dt|dd|tr|pre|blockquote|figure|img|br|hr|input|button)(?=[\s/>])", re.I)
BOILERPLATE_TAGS = frozenset("nav aside footer form button menu dialog".split())
#: Words of classes, ids and roles that name what isn't the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo promotion recommended related "
    "replies search share sharing sidebar skip social sponsor sponsored subscribe toolbar widget widgets".split()
)
ARTICLE_NAMES = frozenset("article main".split())
#: Elements that divide a page; others are part of the text around them.
SECTIONS = frozenset("article aside body dialog div fieldset footer form header main nav section".split())
#: Elements that are never the article, however much they hold.
NEVER_ARTICLE = frozenset("nav aside footer button menu".split())


class Block:
    """A stretch of text under one path of elements, with the number of its characters in links.

    ``apart`` is false if it continues a line of text without a space, as after an inline element.
    """

    __slots__ = ("path", "text", "linked", "apart")

    def __init__(self, path: tuple[str, ...], text: str, linked: int, apart: bool):
        self.path, self.text, self.linked, self.apart = path, text, linked, apart


def _style(tag: str, attributes: str) -> str:
    """The element's tag and names; numbers in names, as in ``post-17``, don't tell branches apart."""
    names = [NUMBER.sub("0", word) for found in STYLE.findall(attributes) for word in "".join(found).lower().split()] if attributes else []
    return ".".join([tag, *sorted(names)])


def _hidden_ends(html: str) -> dict[int, int]:
    """Where each closed HIDDEN element ends, by where its content begins."""
    opened, ends = {}, {}
    for tag in HIDDEN.finditer(html):
        starts = opened.setdefault(tag[2].lower(), [])
        if not tag[1]:
            starts.append(tag.end())
        elif starts:
            ends[starts.pop()] = tag.end()
    return ends


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded, white space folded; scripts and the like left out.

    Head tags are passed over, as what a head may hold has no text of its own, and its
    end tag may be omitted.
    """
    stack: list[tuple[str, str]] = []
    blocks, pieces, path, at = [], [], (), 0
    linked, in_link, apart, plain_sections = 0, False, True, Counter()
    hidden_ends = None

    def flush(inline: bool = False):
        nonlocal linked, apart
        raw = unescape("".join(pieces))
        text = " ".join(raw.split())
        pieces.clear()
        if text:
            blocks.append(Block(path, text, linked, apart or raw[0].isspace()))
            apart = raw[-1].isspace()
        apart = apart or bool(raw and not text) or not inline
        linked = 0

    def close(names, scopes=SCOPES) -> None:
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in names:
                del stack[depth:]
                return
            if stack[depth][0] in scopes:
                return

    while token := TOKEN.search(html, at):
        pieces.append(html[at : token.start()])
        linked += token.start() - at if in_link else 0
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a" or (token[2] and tag in SCOPES):
            in_link = tag == "a" and not token[2]
        if not tag or tag == "head":
            continue
        if not token[2] and tag in HIDDEN_TAGS:
            if hidden_ends is None:
                hidden_ends = _hidden_ends(html)
            if at in hidden_ends:
                at = hidden_ends[at]
            elif tag in ("select", "svg"):
                after = PAGE_TAG.search(html, at)
                at = after.start() if after else len(html)
            continue
        styled = tag in INLINE and token[4] and STYLE.search(token[4])
        if tag in INLINE and not styled and not (token[2] and any(name == tag for name, _ in stack)):
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                pieces.append(" ")
            continue
        flush(tag in INLINE)
        if token[2]:
            close({tag}, frozenset() if tag in SCOPES else SCOPES)
        else:
            if tag not in INLINE:
                close({"p"})
            if tag in SIBLINGS:
                close(SIBLINGS[tag], SCOPES - {"td", "th"})
            style = _style(tag, token[4])
            if style in SECTIONS:
                place = (*(style for _, style in stack), style)
                plain_sections[place] += 1
                style = f"{style}#{plain_sections[place]}"
            stack.append((tag, style))
        path = tuple(style for _, style in stack)
    pieces.append(html[at:])
    flush()
    return blocks


@lru_cache(maxsize=10_000)
def _role(style: str) -> int:
    """-1 for an element that names itself as something else than the article, 1 for the article, 0 otherwise.

    A paragraph's class often describes its subject, so there only a whole name counts.
    """
    tag, *names = style.split(".")
    tag = tag.partition("#")[0]
    words = {word for name in names for word in ([name] if tag not in SECTIONS else re.split(r"[-_]+", name))}
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_NAMES:
        return -1
    return int(tag in ARTICLE_NAMES or bool(ARTICLE_NAMES.intersection(names)))


@lru_cache(maxsize=10_000)
def _tag(style: str) -> str:
    return style.partition(".")[0].partition("#")[0]


@lru_cache(maxsize=10_000)
def _branch_key(branch: tuple[str, ...]) -> int:
    return _key(branch)


def _key(path: tuple[str, ...]) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(path).encode(), digest_size=8).digest(), "big", signed=True)


class Evidence(NamedTuple):
    """Characters found in a branch, summed over pages; linked text counts in ``linked`` alone."""

    plain: int  #: in the branch
    linked: int  #: in the branch
    own: int  #: in the branch, outside further sections
    rival: int  #: in the largest section beside it, or in the parent's own text
    page: int  #: in the whole page
    alike: bool = False  #: whether the branch hardly differs between pages that do

    @property
    def menu(self) -> bool:
        return self.linked > 2 * self.plain

    @property
    def minor(self) -> bool:
        return 4 * self.plain < self.rival

    @property
    def story(self) -> bool:
        return 0 < self.plain <= 2 * self.own

    @property
    def whole(self) -> bool:
        return 0 < 4 * self.page <= 5 * self.plain


def page_evidence(blocks: list[Block]) -> dict[tuple[str, ...], Evidence]:
    """What one page says about each of its branches."""
    plain, linked, own, sections = Counter(), Counter(), Counter(), {}
    of_path: dict[tuple[str, ...], list[int]] = {}
    for block in blocks:
        sums, in_links = of_path.setdefault(block.path, [0, 0]), min(block.linked, len(block.text))
        sums[0] += len(block.text) - in_links
        sums[1] += in_links
    for path, (unlinked, in_links) in of_path.items():
        section = max((depth for depth, style in enumerate(path, 1) if _tag(style) in SECTIONS), default=0)
        for depth in range(len(path) + 1):
            branch = path[:depth]
            plain[branch] += unlinked
            linked[branch] += in_links
            own[branch] += unlinked if depth >= section else 0
            if depth and _tag(branch[-1]) in SECTIONS and _role(branch[-1]) != -1:
                sections.setdefault(branch[:-1], set()).add(branch)
    largest = {parent: sorted(((plain[branch], branch) for branch in found), reverse=True)[:2] for parent, found in sections.items()}
    return {
        branch: Evidence(plain[branch], linked[branch], own[branch],
                         max([own[branch[:-1]], *(size for size, other in largest.get(branch[:-1], ()) if other != branch)])
                         if _tag(branch[-1]) in SECTIONS else 0, plain[()])
        for branch in plain if branch
    }


def _looks(blocks: list[Block]) -> dict[tuple[str, ...], tuple[str, str]]:
    """For every branch of the page, its layout (the elements below it) and its content."""
    layout, content = {}, {}
    for block in blocks:
        for depth in range(1, len(block.path) + 1):
            branch = block.path[:depth]
            layout.setdefault(branch, []).append("".join(block.path[depth : depth + 1]))
            content.setdefault(branch, []).append(block.text)
    return {branch: ("\n".join(layout[branch]), "\n".join(content[branch])) for branch in layout}


def _observe(batches):
    """Three rows for each branch of each page: how its layout, its content and the page look; the first carries the evidence."""
    sums = Evidence._fields[:5]
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            blocks = read_blocks(html or "")
            evidence, whole = page_evidence(blocks), _key(tuple(block.text for block in blocks))
            for branch, (layout, content) in _looks(blocks).items():
                if not any(_tag(style) in NEVER_ARTICLE for style in branch):
                    key = _branch_key(branch)
                    rows.append((host, key, 0, _key((layout,)), *evidence[branch][:5]))
                    rows.append((host, key, 1, _key((content,)), 0, 0, 0, 0, 0))
                    rows.append((host, key, 2, whole, 0, 0, 0, 0, 0))
        columns = [*zip(*rows)] or [()] * 9
        types = [pa.string(), pa.int64(), pa.int32(), *[pa.int64()] * 6]
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types)], ["host", "branch", "kind", "value", *sums])


def site_branches(pages: DataFrame) -> DataFrame:
    """host, branch, n_pages, importance and the summed evidence for every branch of the sites' trees.

    The importance is the entropy of a branch's layout or content, whichever is larger,
    as a share of the entropy of its whole pages: copies of one page say nothing about
    their branches. Equal looks are counted where the pages are read, so a large host is
    spread over all tasks.
    """
    sums = Evidence._fields[:5]
    columns = "host string, branch long, kind int, value long, " + ", ".join(f"{name} long" for name in sums)
    looks = pages.mapInArrow(_observe, columns).groupBy("host", "branch", "kind", "value").agg(
        F.count("*").alias("n"), *(F.sum(name).alias(name) for name in sums))
    spread = looks.groupBy("host", "branch", "kind").agg(
        F.sum("n").alias("n_pages"), F.sum(F.expr("n * ln(n)")).alias("s"), *(F.sum(name).alias(name) for name in sums)
    ).withColumn("entropy", F.log("n_pages") - F.col("s") / F.col("n_pages"))
    of_branch, of_page = F.max(F.when(F.col("kind") < 2, F.col("entropy"))), F.max(F.when(F.col("kind") == 2, F.col("entropy")))
    return spread.groupBy("host", "branch").agg(
        F.max("n_pages").alias("n_pages"), F.when(of_page > 1e-9, of_branch / of_page).otherwise(1.0).alias("importance"),
        *(F.sum(name).alias(name) for name in sums))


def main_text(html: str | None, site: dict[int, Evidence] | None = None) -> str:
    """The page's text without its unimportant branches; if it marks an article, only what is inside.

    ``site`` holds what all pages of the host say about a branch. For other branches, the
    page speaks for itself. From the top of a block's path down:

    * A branch alike on all pages goes.
    * A section that names itself a menu, advert or the like goes, unless it holds nearly all of the page.
    * Outside the story, lists of links go, and sections much smaller than the text beside them.
    * The story begins at an element marked as the article, or at the first section with mostly text of its own.
    """
    blocks, kept, marked, apart = read_blocks(html or ""), [], False, False
    site, alone = site or {}, {}
    verdicts: dict[tuple[str, ...], tuple[bool, bool, bool]] = {(): (True, False, False)}

    def evidence(branch):
        known = site.get(_branch_key(branch))
        if known is None and not alone:
            alone.update(page_evidence(blocks))
        return known or alone[branch]

    def verdict(branch):
        """Whether the branch stays, is in the story, and is in an element marked as the article."""
        if branch not in verdicts:
            stays, story, article = verdict(branch[:-1])
            if stays:
                tag, role = _tag(branch[-1]), _role(branch[-1])
                known = evidence(branch)
                named = role == -1 or (tag == "header" and not story)
                small = not story and tag not in INLINE and (known.minor or (known.menu and role != 1))
                stays = not (known.alike or small or (named and (tag in NEVER_ARTICLE or not known.whole)))
                article = article or role == 1
                story = story or article or (known.story and tag in SECTIONS and tag != "body")
            verdicts[branch] = stays, story, article
        return verdicts[branch]

    for block in blocks:
        stays, _, article = verdict(block.path)
        if stays and article and not marked:
            kept, marked = [], True
        apart = apart or block.apart
        if stays and (article or not marked):
            kept.append(f" {block.text}" if apart and kept else block.text)
            apart = False
    return "".join(kept)


def extract_main_text(pages: DataFrame, least_pages: int = 3, least_importance: float = 0.2, host_parts: int = 64) -> DataFrame:
    """page_id, url and text: the main text of every page, empty if there is none.

    A branch is judged by its site if at least ``least_pages`` pages and a thousandth of
    the host's pages have it; so a host's list of branches is at most a thousand times as
    long as a page's, however many pages there are. Rarer branches are judged by their page. A null html is an empty page. Pages without a host, because their url is
    null or no address, are taken as one site. Every host's pages are dealt to
    ``host_parts`` parts, each with its own copy of the host's list, so that a large host
    isn't one task's work.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")).alias("host"))
    site = (
        site_branches(rows.select("host", "html")).where(F.col("n_pages") >= least_pages)
        .join(rows.groupBy("host").agg(F.count("*").alias("host_pages")), "host")
        .where(F.col("n_pages") * 1000 >= F.col("host_pages"))
        .groupBy("host").agg(F.collect_list(F.struct(
            "branch", *Evidence._fields[:5], (F.col("importance") < least_importance).alias("alike"))).alias("site"))
        .select("host", "site", F.explode(F.sequence(F.lit(0), F.lit(host_parts - 1))).alias("part"))
    )
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(host_parts)).cast("int"))

    def extract(batches):
        for batch in batches:
            texts, sites = [], {}
            for host, html, known in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), batch["site"]):
                if host not in sites:
                    sites = {host: {entry.pop("branch"): Evidence(**entry) for entry in known.as_py() or ()}}
                texts.append(main_text(html, sites[host]))
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    joined = dealt.join(site, ["host", "part"], "left").select("page_id", "url", "host", "html", "site")
    return joined.mapInArrow(extract, "page_id long, url string, text string")


def page_text_report(spark, root: str) -> DataFrame:
    """The main text of every saved web page and its length in characters."""
    return extract_main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
