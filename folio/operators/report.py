"""The saved report: mean price per rating beside a low-stock summary.

Each piece prunes books to the two or three columns it needs, so the Parquet
scan reads only those; the low-stock filter reaches the scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOW_STOCK_THRESHOLD = 2


def low_stock(books: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Books with ``stock <= threshold``; rows with null stock are left out."""
    return books.filter(F.col("stock") <= F.lit(threshold))


def avg_price_by_rate(books: DataFrame) -> DataFrame:
    """Mean 4-byte price per rating, averaged in double precision; a null rate is its own group."""
    return books.groupBy("rate").agg(F.avg(F.col("price").cast("double")).alias("avg_price"))


def low_stock_summary(books: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Always one row: how many books are low on stock and the newest ``created`` among them."""
    return low_stock(books.select("stock", "created"), threshold).agg(
        F.count(F.lit(1)).alias("qnt_books"), F.max("created").alias("stock_date")
    )


def attach_summary(groups: DataFrame, summary: DataFrame) -> DataFrame:
    """Repeat a one-row summary beside every group.

    The summary is a global aggregate, so it has exactly one row whatever the
    data size and broadcasting it is always safe.
    """
    return groups.crossJoin(F.broadcast(summary))


def stock_report(books: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """``rate, avg_price, qnt_books, stock_date``; no rows when books is empty."""
    return attach_summary(avg_price_by_rate(books), low_stock_summary(books, threshold)).select(
        "rate", "avg_price", F.col("qnt_books").cast("bigint").alias("qnt_books"), "stock_date"
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, with no ordering: a quick look that reads as little as possible."""
    return df.limit(n)


# Expected SQL (DuckDB dialect, tables registered as views) that states what
# each query above returns; the tests compare the queries with it.

BOOKS_SCAN_SQL = """
SELECT upc, item_type, category, rate, price, price_excl_tax, price_incl_tax, tax,
       stock, reviews, created, updated
FROM books
"""

LOW_STOCK_SQL = "SELECT * FROM books WHERE stock <= 2"

AVG_PRICE_BY_RATE_SQL = "SELECT rate, avg(CAST(price AS DOUBLE)) AS avg_price FROM books GROUP BY rate"

LOW_STOCK_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS qnt_books, max(created) AS stock_date
FROM books WHERE stock <= 2
"""

STOCK_REPORT_SQL = f"SELECT * FROM ({AVG_PRICE_BY_RATE_SQL}) CROSS JOIN ({LOW_STOCK_SUMMARY_SQL})"

CATEGORY_STOCK_SQL = "SELECT category, count(*) AS books, sum(stock) AS copies, max(reviews) AS most_reviews FROM books GROUP BY category"
