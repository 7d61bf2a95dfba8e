"""Approximate answers for very large batch and books tables.

Each estimate has a stated error bound and costs one pass with map-side
partial aggregation:

* quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary per
  group); with ``accuracy = 10_000`` a returned value's rank is within 0.01% of
  the row count of the exact rank;
* distinct counts use ``approx_count_distinct`` (HyperLogLog++), here with a
  1% relative standard deviation;
* heavy categories use ``approx_top_k`` (a frequent-items sketch), whose estimates
  are off by at most 3.5 / ``counters`` of the rows, a sixth of a percent here;
* the sampled report draws each books row independently (Bernoulli sampling).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.report import stock_report

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
HEAVY_COUNTERS = 2048


def approx_price_quantiles(batches: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Price quartiles per rating over rows with both a rating and a price; repeated rows count each time."""
    priced = batches.filter(F.col("rate").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx(F.col("price").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return priced.groupBy("rate").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "rate", F.col("rows").cast("bigint").alias("rows"),
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
    )


def approx_distinct_products(batches: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per category (null included): exact row count and estimated distinct product codes."""
    return batches.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("upc", rsd).cast("bigint").alias("products"),
    )


def approx_top_categories(batches: DataFrame, share: float = 0.05, counters: int = HEAVY_COUNTERS) -> DataFrame:
    """Categories holding at least ``share`` of all rows, with estimated row counts.

    A category is returned when its estimate comes within the sketch's error of
    ``share``, which keeps every category at or above it and none far below.
    """
    least = max(share - 3.5 / counters, 1 / counters)
    found = batches.agg(
        F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(category, {math.ceil(1 / least)}, {counters})").alias("top")
    )
    return (
        found.select("rows", F.inline("top")).filter(F.col("item").isNotNull() & (F.col("count") >= F.col("rows") * least))
        .select(F.col("item").alias("category"), F.col("count").alias("est_rows"))
    )


def approx_stock_report(books: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """The stock report over a Bernoulli sample of books, with the low-stock count scaled by ``1 / fraction``."""
    sample = books.sample(withReplacement=False, fraction=fraction, seed=seed)
    return stock_report(sample).select(
        "rate", "avg_price", F.round(F.col("qnt_books") / F.lit(fraction)).cast("bigint").alias("qnt_books"), "stock_date"
    )
