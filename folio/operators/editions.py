"""Finding offers of the same book among suppliers that use codes of their own and write titles in their own way.

No two offers are compared. What suppliers write differently is taken out of titles and names,
so that equal books get equal keys: a title's key is all its letters in order of the alphabet, which
neither the place of an article nor swapped letters change. Offers with equal keys are one book, unless
their product numbers differ. Few offers lack an author; these are found by title and year or publisher.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Where a subtitle begins, and the ways to write the number of a volume.
SUBTITLE = r"\s*(?:[:(\[]|\s[-\x{2013}]|[-\x{2013}]\s).*$"
VOLUME = r"\b(?:volume|vol|part|book|bk)\b\.?\s*(\d+)"


@F.pandas_udf(T.StringType())
def fold(texts: pd.Series) -> pd.Series:
    """Texts in lower case without accents."""
    return texts.map(lambda text: "".join(c for c in unicodedata.normalize("NFKD", text.casefold()) if not unicodedata.combining(c)), na_action="ignore")


def _letters(text: Column) -> Column:
    """The letters and digits of a text in order of the alphabet."""
    return F.array_join(F.array_sort(F.split(F.regexp_replace(text, r"[^\p{L}\p{N}]", ""), "")), "")


def title_key(folded: Column) -> Column:
    """Equal for the ways to write a title; a title without letters before its subtitle counts with all it has."""
    main = _letters(F.regexp_replace(F.regexp_replace(folded, SUBTITLE, ""), VOLUME, "volume$1"))
    return F.when(main != "", main).otherwise(F.concat(F.lit("="), folded))


def author_key(folded: Column) -> Column:
    """Last name and first letter of the first name, from "First Last", "F. Last" or "Last, First"; null if empty."""
    name = F.when(folded.contains(","), F.regexp_replace(folded, r"^([^,]*),\s*(.*)$", "$2 $1")).otherwise(folded)
    last, first = F.regexp_extract(name, r"(\S+)\s*$", 1), F.regexp_extract(name, r"^\s*(\p{L})\S*\s", 1)
    return F.when(_letters(last) != "", F.concat(_letters(last), F.lit(" "), first))


def _keys(offers: DataFrame) -> DataFrame:
    folded = offers.select("offer_id", "year", "ean", *[fold(c).alias(c) for c in ("title", "author", "publisher")])
    digits = F.regexp_replace("ean", r"\D", "")
    return folded.select(
        "offer_id", "year", F.when(digits != "", digits).alias("ean"), title_key(F.col("title")).alias("title"),
        author_key(F.col("author")).alias("author"), F.regexp_extract("publisher", r"^\W*(\w+)", 1).alias("publisher"))


def _by_key(offers: DataFrame, books: DataFrame, keys: list[str]) -> DataFrame:
    """offer_id and book of offers whose keys belong to one known book only."""
    one = books.groupBy("title", *keys).agg(F.min("book").alias("book"), F.max("book").alias("other")).where("book = other")
    return offers.join(one, ["title", *keys]).select("offer_id", "book")


def match_editions(offers: DataFrame) -> DataFrame:
    """offer_id and book, the smallest offer_id of the same book, for every offer.

    ``offers`` has offer_id, title, author, publisher, year and ean. Offers that both have an ean are the
    same book exactly if its digits agree. Another volume or author is another book. An offer without
    author and ean belongs to the book with its title that appeared within a year of it, or
    else at its publisher, if there is just one. An offer without title has the book of its ean alone.
    """
    keyed = _keys(offers)
    named = keyed.where("title IS NOT NULL AND author IS NOT NULL").groupBy("title", "author").agg(
        F.coalesce(F.concat(F.lit("ean "), F.mode("ean", deterministic=True)), F.concat(F.lit("offer "), F.min("offer_id").cast("string"))).alias("named"))
    own = F.coalesce(F.concat(F.lit("ean "), "ean"), "named")
    labelled = keyed.join(named, ["title", "author"], "left").withColumn("book", own)
    known, rest = labelled.where("book IS NOT NULL"), labelled.where("book IS NULL").drop("book")
    near = known.select("title", "book", F.explode(F.array(*[F.col("year") + i for i in (-1, 0, 1)])).alias("year")).distinct()
    by_year = _by_key(rest, near, ["year"]).withColumnRenamed("book", "by_year")
    by_publisher = _by_key(rest.where("publisher != ''"), known, ["publisher"]).withColumnRenamed("book", "by_publisher")
    alone = F.concat_ws(" ", F.lit("title"), F.coalesce("title", F.col("offer_id").cast("string")), "year", "publisher")
    found = rest.select("offer_id", alone.alias("alone")).join(by_year, "offer_id", "left").join(by_publisher, "offer_id", "left").select(
        "offer_id", F.coalesce("by_year", "by_publisher", "alone").alias("book"))
    labels = known.select("offer_id", "book").unionByName(found)
    smallest = labels.groupBy("book").agg(F.min("offer_id").alias("first"))
    return labels.join(smallest, "book").select("offer_id", F.col("first").alias("book"))
