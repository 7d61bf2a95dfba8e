"""Product-page fields as column expressions over normalized, script-free pages.

Each field reads the page the way the catalogue's pages are laid out: a
breadcrumb whose category link carries the slug, a display-price paragraph, a
star-rating paragraph and a striped information table of seven cells. Fields
that cannot be read come back null, and the record builder lists them as the
reasons a page is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.html import element_pattern
from folio.functions.values import decimal_value, strip_ws

# Listing tiles: li elements whose class is exactly this.
TILE_CLASS = "col-xs-6 col-sm-4 col-md-3 col-lg-3"
TILE = element_pattern("li", TILE_CLASS, capture_inner=True)

# The first anchor's opening tag, up to its ">" outside quoted values if its quotes are in pairs, and its href value with and without quotes.
# The possessive "*+" keeps Java from using up its stack on a tag with thousands of quoted values.
ANCHOR = r"""<a(?:\s[^>"]*(?:"[^"]*"[^>"]*)*+)?>|<a\s[^>]*>"""
HREF = r"""(?i)\shref\s*=\s*"([^"]*)\""""
BARE_HREF = r"""(?i)\shref\s*=\s*([^\s">]+)"""

# The information table, and its data cells from the opening tag through the first "</td>".
INFO_TABLE = element_pattern("table", "table table-striped")
CELL = r"(?s)<td(?:\s[^>]*)?>.*?</td>"

# A text cell written exactly as <td>X</td>, X on one line; money cells add a leading pound sign.
TEXT_CELL = r"^<td>([^\n]*)</td>$"
MONEY_CELL = r"^<td>£([^\n]*)</td>$"
STOCK_CELL = r"stock \(([^\n]*?) available\)</td>$"

# The first breadcrumb list and the slug after "/books/" in it.
BREADCRUMB = element_pattern("ul", "breadcrumb")
SLUG = r"/books/([^\n]*?)_"

# The first star-rating word, and the first display price written in pounds.
RATING = r'"star-rating ([^\n]*?)"'
PRICE = r'<p class="price_color">£([^\n]*?)</p>'

# Star-rating words and the rates they stand for.
RATE_WORDS = {"one": 1, "two": 2, "three": 3, "four": 4, "five": 5}

# Names of the seven information-table fields, in cell order.
TABLE_FIELDS = ["upc", "item_type", "price_excl_tax", "price_incl_tax", "tax", "stock", "reviews"]


def _lit(pattern: str) -> Column:
    return F.lit(pattern)


def listing_tiles(clean: Column) -> Column:
    """Inner text of each tile of a listing page, in document order."""
    return F.regexp_extract_all(clean, _lit(TILE), 1)


def first_match(text: Column, pattern: str) -> Column:
    """The first whole match of ``pattern``, or ``''`` when there is none (every match is non-empty)."""
    return F.regexp_extract(text, pattern, 0)


def first_anchor_href(tile: Column) -> Column:
    """``href`` of the tile's first ``<a>``; null when there is no anchor or it has no href."""
    anchor = first_match(tile, ANCHOR)
    bare = F.regexp_replace(anchor, '"[^"]*"', '""')
    return F.when(anchor.rlike(HREF), F.regexp_extract(anchor, HREF, 1)).when(bare.rlike(BARE_HREF), F.regexp_extract(bare, BARE_HREF, 1))


def text_cell(cell: Column) -> Column:
    return F.when(cell.rlike(TEXT_CELL), F.regexp_extract(cell, TEXT_CELL, 1))


def money_cell(cell: Column) -> Column:
    return F.when(cell.rlike(MONEY_CELL), F.regexp_extract(cell, MONEY_CELL, 1))


def stock_cell(cell: Column) -> Column:
    return F.when(cell.rlike(STOCK_CELL), F.regexp_extract(cell, STOCK_CELL, 1).try_cast("int"))


def integer_cell(cell: Column) -> Column:
    return text_cell(cell).try_cast("int")


def table_fields(cells: Column) -> list[Column]:
    """The seven table fields, read by position; cells past the seventh are ignored."""
    c = [F.get(cells, i) for i in range(7)]
    return [
        F.lower(text_cell(c[0])).alias("upc"),
        F.lower(text_cell(c[1])).alias("item_type"),
        money_cell(c[2]).alias("price_excl_tax"),
        money_cell(c[3]).alias("price_incl_tax"),
        money_cell(c[4]).alias("tax"),
        stock_cell(c[5]).alias("stock"),
        integer_cell(c[6]).alias("reviews"),
    ]


def bad_cells(fields: list[Column]) -> Column:
    """Numbers (1 to 7) of the cells that are missing or break their rule, ascending."""
    return F.array_compact(F.array(*[F.when(f.isNull(), F.lit(i + 1)) for i, f in enumerate(fields)]))


def star_rate(word: Column) -> Column:
    """1 to 5 for the five rating words in any case; null for any other word."""
    words = F.create_map(*[x for k, v in RATE_WORDS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(words, F.lower(word))


def page_parts(pages: DataFrame, page: str = "_page", keep: list[str] | None = None) -> DataFrame:
    """The pieces of each cleaned product page the fields are read from.

    Built in separate projections so that each page-wide search runs once per
    page: a later projection refers to an earlier result several times, which
    keeps the optimizer from copying the search into every use. Adds
    ``cells`` (null without the table), ``category``, ``word``, ``rate`` and
    ``price``; ``keep`` names the other columns to carry.
    """
    keep = [c for c in (keep if keep is not None else pages.columns) if c != page]
    found = pages.select(
        *keep,
        first_match(F.col(page), INFO_TABLE).alias("_table"),
        first_match(F.col(page), BREADCRUMB).alias("_crumb"),
        first_match(F.col(page), RATING).alias("_rating"),
        first_match(F.col(page), PRICE).alias("_price"),
    )
    pieces = found.select(
        *keep,
        F.when(F.col("_table") != "", F.regexp_extract_all(F.col("_table"), _lit(CELL), 0)).alias("cells"),
        first_match(F.col("_crumb"), SLUG).alias("_slug"),
        F.when(F.col("_rating") != "", strip_ws(F.regexp_extract(F.col("_rating"), RATING, 1))).alias("word"),
        F.when(F.col("_price") != "", F.regexp_extract(F.col("_price"), PRICE, 1)).alias("_price_text"),
    )
    return pieces.select(
        *keep,
        "cells",
        F.when(F.col("_slug") != "", F.lower(F.regexp_extract(F.col("_slug"), SLUG, 1))).alias("category"),
        "word",
        star_rate(F.col("word")).alias("rate"),
        decimal_value(F.col("_price_text")).alias("price"),
    )
