"""How the catalogue moves between runs: per run and category, products, prices and copies in stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_price_trend(batches: DataFrame) -> DataFrame:
    """Per (run, category) of the staged batches: rows, distinct products, prices and copies in stock.

    ``price_sum`` over the ``priced`` rows gives the mean price; the two are
    kept apart so that merging trends of several runs stays exact. ``share`` is
    the category's part of the run's rows. The distinct count is
    exact (Spark plans it as two aggregations, each combined map-side), and the
    run totals are a second small aggregate joined back on the run.
    """
    per_category = batches.groupBy("run_id", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("upc").alias("products"),
        F.count("price").alias("priced"),
        F.sum("price").alias("price_sum"),
        F.sum("stock").alias("copies"),
    )
    per_run = batches.groupBy("run_id").agg(F.count(F.lit(1)).alias("_run_rows"))
    return per_category.join(per_run, "run_id").select(
        "run_id", "category",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("products").cast("bigint").alias("products"),
        F.col("priced").cast("bigint").alias("priced"),
        "price_sum",
        F.col("copies").cast("bigint").alias("copies"),
        (F.col("rows") / F.col("_run_rows")).alias("share"),
    )


# Expected SQL (DuckDB dialect, tables registered as views) for the trend above.
CATEGORY_PRICE_TREND_SQL = """
WITH per_category AS (
    SELECT run_id, category, count(*) AS rows, count(DISTINCT upc) AS products,
           count(price) AS priced, sum(price) AS price_sum, sum(stock) AS copies
    FROM book_batches GROUP BY run_id, category),
per_run AS (SELECT run_id, count(*) AS run_rows FROM book_batches GROUP BY run_id)
SELECT c.run_id, c.category, CAST(c.rows AS BIGINT) AS rows, CAST(c.products AS BIGINT) AS products,
       CAST(c.priced AS BIGINT) AS priced, c.price_sum, CAST(c.copies AS BIGINT) AS copies, c.rows / r.run_rows AS share
FROM per_category c JOIN per_run r USING (run_id)
"""
