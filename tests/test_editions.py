"""Offers of the same book under different codes, and database reads in equal parts."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from folio.operators.editions import match_editions
from folio.sources.tables import read_table

COLUMNS = "offer_id long, title string, author string, publisher string, year int, ean string"

# Made-up offers; the first number is the book that each belongs to.
OFFERS = [
    (1, "The Old Café", "Anna Berg", "Linden Press", 1990, "999-00-1"),
    (1, "OLD CAFE, THE", "Berg, Anna", "Linden", 1991, "999001"),
    (1, "Teh Old Café (A Novel)", "A. Berg", None, None, None),
    (1, "The Old Cafe: A Novel", None, "Linden Press", 1991, None),
    (2, "The Old Café, Volume 2", "Anna Berg", "Linden Press", 1993, None),
    (2, "Old Cafe, Vol. 2, The - More", "A. Berg", "Linden Press", 1993, "999002"),
    (3, "The Old Café", "Otto Berg", "Harbour Books", 1970, None),
    (3, "The Old Café", None, "Harbour", None, None),
    (4, "The Old Café", "Anna Berg", "Linden Press", 2015, "999004"),
    (5, "東京の本", "田中 花", None, None, None),
    (5, "東京の本 ", "田中 花", None, 2001, None),
    (6, "(untitled)", None, None, None, None),
    (7, "", None, None, None, None),
    (8, None, None, None, None, "999008"),
    (8, "Found By Number", "No One", None, None, "99 9008"),
]


def test_ways_to_write_one_book_are_matched(spark):
    offers = spark.createDataFrame([(i, *offer[1:]) for i, offer in enumerate(OFFERS)], COLUMNS)
    expected = {i: min(j for j, other in enumerate(OFFERS) if other[0] == offer[0]) for i, offer in enumerate(OFFERS)}
    assert dict(map(tuple, match_editions(offers).collect())) == expected
    assert match_editions(offers.limit(0)).count() == 0


def test_hidden_product_numbers_are_found_again(spark, sf001):
    offers = read_table(spark, sf001, "price_lists").withColumn("hidden", F.pmod(F.xxhash64("offer_id"), F.lit(3)) == 0)
    found = dict(map(tuple, match_editions(offers.withColumn("ean", F.when(~F.col("hidden"), F.col("ean")))).collect()))
    rows = offers.where("ean IS NOT NULL").select("offer_id", F.regexp_replace("ean", "-", "").alias("ean"), "hidden").collect()
    pairs = [(a.ean == b.ean, found[a.offer_id] == found[b.offer_id]) for a, b in combinations(rows, 2) if a.hidden or b.hidden]
    right = pairs.count((True, True))
    assert right >= 0.95 * sum(same for same, _ in pairs) and right >= 0.98 * sum(same for _, same in pairs)
