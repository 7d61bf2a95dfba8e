"""Markup clean-up and element selection over raw pages, as built-in column expressions.

No DOM is built: pages are brought to one markup form (pound entities decoded,
tag names lower case, attribute values double-quoted), comments and scripts are
cut out, and elements are then found with regular expressions. Everything
stays inside the JVM and whole-stage code generation; no Python runs per page.

Page fields are read up to the first closing tag of an element's name;
``select_elements`` can also follow elements of one name into each other.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entities for the pound sign that some sites write instead of the character.
POUND_ENTITIES = r"&pound;|&#163;"

# A tag name right after "<" or "</", a tag up to its ">" (which may also stand in a quoted value), and the next
# single-quoted attribute value with all before it; quotes inside double-quoted values are left alone.
_TAG_NAME = r"^/?[A-Za-z][^\s/>]*"
_TAG = r"""^(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_SINGLE_QUOTED = r"""\G((?:[^"']++|"[^"]*+")*+)(?<==\s{0,9})'([^']*+)'"""

# Comments, and script blocks in any letter case; an unclosed one runs to the end of the page.
COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script>|\z)"


def decode_pound(html: Column) -> Column:
    return F.regexp_replace(html, POUND_ENTITIES, "£")


def _normalize_tags(html: Column) -> Column:
    """Lower-case every tag name and double-quote single-quoted attribute values.

    The page is split at each ``<``; in every piece that starts with a tag
    name, the name is lower-cased and quotes are rewritten up to the end of the
    tag. The pieces are joined again with ``<``, so all other text is kept.
    """

    def fix(piece: Column, i: Column) -> Column:
        name = F.regexp_extract(piece, _TAG_NAME, 0)
        head = F.regexp_extract(piece, _TAG, 0)
        attrs = head.substr(F.length(name) + 1, F.lit(1 << 30))
        rest = piece.substr(F.length(head) + 1, F.lit(1 << 30))
        fixed = F.concat(F.lower(name), F.regexp_replace(attrs, _SINGLE_QUOTED, '$1"$2"'), rest)
        return F.when((i == 0) | (name == ""), piece).otherwise(fixed)

    return F.array_join(F.transform(F.split(html, "<", -1), fix), "<")


def normalize_html(html: Column) -> Column:
    """One markup form: pound entities decoded, tag names lower case, attribute values double-quoted.

    Idempotent. Pages that already have that form skip the split-and-join step.
    """
    decoded = decode_pound(html)
    needs_tags = decoded.rlike(r"""</?[A-Z]|<[a-z](?:[^>"']++|"[^"]*+")*+'""")
    return F.when(needs_tags, _normalize_tags(decoded)).otherwise(decoded)


def strip_scripts_comments(html: Column) -> Column:
    """Remove every comment and script block, both ends included; all other text is kept byte for byte."""
    return F.when(html.rlike(r"(?i)<!--|<script"), F.regexp_replace(html, COMMENT_OR_SCRIPT, "")).otherwise(html)


def clean_html(html: Column) -> Column:
    """The form selectors run on: normalized, without comments and scripts."""
    return strip_scripts_comments(normalize_html(html))


def class_attribute(css_class: str | None, quotes: str = '"') -> str:
    """Pattern for a ``class`` attribute.

    Several words must equal the attribute exactly; one word may be any
    whitespace-separated token of it.
    """
    if css_class is None:
        return ""
    words = css_class.split()
    alts = []
    for q in quotes:
        if len(words) > 1:
            alts.append(rf"class={q}\Q{css_class}\E{q}")
        else:
            other = f"[^{q}]"
            alts.append(rf"class={q}(?:{other}*\s)?\Q{words[0]}\E(?:\s{other}*)?{q}")
    return "(?:" + "|".join(alts) + ")"


def opening_pattern(tag: str, css_class: str | None = None, quotes: str = '"', any_case: bool = False) -> str:
    """Pattern for an opening tag; see ``element_pattern``."""
    name = f"(?i:{re.escape(tag)})" if any_case else re.escape(tag)
    if css_class is None:
        return rf"<{name}(?:\s[^>]*)?>"
    return rf"<{name}\s(?:[^>]*?\s)?{class_attribute(css_class, quotes)}[^>]*>"


def element_pattern(tag: str, css_class: str | None = None, quotes: str = '"', capture_inner: bool = False,
                    any_case: bool = False) -> str:
    """Pattern for an element from its opening tag to the first following closing tag of the same name.

    Tag names match in any letter case only with ``any_case``; normalized
    pages already have lower-case names. Class values always match exactly.
    """
    name = f"(?i:{re.escape(tag)})" if any_case else re.escape(tag)
    opening = opening_pattern(tag, css_class, quotes, any_case)
    inner = "(.*?)" if capture_inner else ".*?"
    return rf"(?s){opening}{inner}</{name}>"


def select_elements(html: Column, tag: str = "li", css_class: str | None = None, whole: bool = False) -> Column:
    """Outer text of matching elements, one for every opening tag in document order, as ``array<string>``.

    An element reaches to the first closing tag of its name after it, so one that holds another
    of its name is cut short; with ``whole`` it reaches to its own closing tag. An element
    that is never closed is left out. The tag name matches in any case; comments and scripts are
    ignored. The class attribute may use either quote character, as raw pages do.
    """
    page = strip_scripts_comments(html)
    opening = opening_pattern(tag, css_class, "\"'", any_case=True)
    name = f"(?i:{re.escape(tag)})"
    if whole:
        return _balanced(page, opening, name)
    # Cut behind each closing tag; in a piece, every opening tag's element reaches to the end of the piece.
    pieces = F.split(page, rf"(?<=</{name}>)")
    closed = F.filter(pieces, lambda piece: piece.rlike(f"</{name}>$"))
    return F.flatten(F.transform(closed, lambda piece: F.regexp_extract_all(piece, F.lit(rf"(?s)(?=({opening}.*))<"), F.lit(1))))


def _balanced(page: Column, opening: str, name: str) -> Column:
    """Elements up to their own closing tags: each closing tag ends the innermost open element of its name."""
    pieces = F.split(page, rf"(?=<{name}[\s>])|(?=</{name}>)")
    places = F.struct(F.array().cast("array<int>").alias("open"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def step(state: Column, i: Column) -> Column:
        piece, stack = F.get(pieces, i), state["open"]
        closed = F.struct(F.element_at(stack, -1).alias("start"), i.alias("end"))
        return (
            F.when(piece.rlike(f"^<{name}[\\s>]"), F.struct(F.array_append(stack, i).alias("open"), state["found"].alias("found")))
            .when(piece.rlike(f"^</{name}>") & (F.size(stack) > 0),
                  F.struct(F.slice(stack, 1, F.size(stack) - 1).alias("open"), F.array_append(state["found"], closed).alias("found")))
            .otherwise(state)
        )

    found = F.array_sort(F.aggregate(F.sequence(F.lit(0), F.size(pieces) - 1), places, step)["found"])
    wanted = F.filter(found, lambda x: F.get(pieces, x["start"]).rlike(f"^{opening}"))
    return F.transform(wanted, lambda x: F.concat(
        F.array_join(F.slice(pieces, x["start"] + 1, x["end"] - x["start"]), ""), F.regexp_extract(F.get(pieces, x["end"]), f"^</{name}>", 0)))
