"""The stock report kept up to date from the changes of each load, without reading books again.

All that the report needs are sums per rating and ``created`` time: these can be added and
subtracted exactly, and the newest time with low stock is found among the few sums that are left.
Prices are summed as whole numbers of a tiny unit, so that a price that leaves takes away just what it brought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.report import LOW_STOCK_THRESHOLD, attach_summary

KEYS = ["rate", "created"]
SUMS = ["books", "prices", "price_sum", "low"]

# Prices are counted in units of 1 / 2**30; 4-byte prices from a penny upwards are whole multiples of it.
PRICE_UNITS = float(1 << 30)


def _add_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*KEYS).agg(*[F.sum(c).cast("decimal(38,0)" if c == "price_sum" else "long").alias(c) for c in SUMS])


def report_sums(books: DataFrame, threshold: int = LOW_STOCK_THRESHOLD, sign: int = 1) -> DataFrame:
    """Per rating and ``created``: books, books with a price, sum of prices, and books low on stock."""
    price = (F.col("price").cast("double") * PRICE_UNITS).try_cast("decimal(28,0)")
    return _add_up(books.select(
        *KEYS, F.lit(sign).alias("books"), F.when(price.isNotNull(), sign).otherwise(0).alias("prices"),
        F.coalesce(price * sign, F.lit(0)).alias("price_sum"), F.when(F.col("stock") <= threshold, sign).otherwise(0).alias("low")))


def add_changes(sums: DataFrame, changes: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """The sums after changes of books, as ``operators.changes`` describes them."""
    gone = report_sums(changes.where("before IS NOT NULL").select("before.*"), threshold, sign=-1)
    come = report_sums(changes.where("after IS NOT NULL").select("after.*"), threshold)
    return _add_up(sums.unionByName(gone).unionByName(come)).where("books > 0")


def report_from_sums(sums: DataFrame) -> DataFrame:
    """The stock report over the books that the sums stand for."""
    prices = sums.groupBy("rate").agg((F.sum("price_sum").cast("double") / PRICE_UNITS / F.nullif(F.sum("prices"), F.lit(0))).alias("avg_price"))
    low = sums.agg(F.coalesce(F.sum("low"), F.lit(0)).alias("qnt_books"), F.max(F.when(F.col("low") > 0, F.col("created"))).alias("stock_date"))
    return attach_summary(prices, low).select("rate", "avg_price", F.col("qnt_books").cast("bigint").alias("qnt_books"), "stock_date")
