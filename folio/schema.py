"""Table schemas of the catalogue warehouse and the limits the books table enforces."""

from __future__ import annotations

from pyspark.sql import types as T

# Key column of the books table.
KEY = "upc"

# Maximum lengths of the text columns of books, ignoring trailing spaces.
TEXT_LIMITS = {"upc": 25, "item_type": 25, "category": 50}

# The three money columns, extracted as text and stored as 4-byte floats.
MONEY_COLUMNS = ["price_excl_tax", "price_incl_tax", "tax"]

# The ten product fields a page yields, in record order.
RECORD_FIELDS = [
    "upc",
    "item_type",
    "category",
    "rate",
    "price",
    "price_excl_tax",
    "price_incl_tax",
    "tax",
    "stock",
    "reviews",
]

BOOKS_SCHEMA = T.StructType(
    [
        T.StructField("upc", T.StringType(), False),
        T.StructField("item_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("rate", T.IntegerType()),
        T.StructField("price", T.FloatType()),
        T.StructField("price_excl_tax", T.FloatType()),
        T.StructField("price_incl_tax", T.FloatType()),
        T.StructField("tax", T.FloatType()),
        T.StructField("stock", T.IntegerType()),
        T.StructField("reviews", T.IntegerType()),
        T.StructField("created", T.TimestampNTZType()),
        T.StructField("updated", T.TimestampNTZType()),
    ]
)

BOOKS_COLUMNS = [f.name for f in BOOKS_SCHEMA.fields]

# SQL definition of books, with the length limits and the load-time defaults.
BOOKS_DDL = """
    upc VARCHAR(25) NOT NULL,
    item_type VARCHAR(25),
    category VARCHAR(50),
    rate INT,
    price FLOAT,
    price_excl_tax FLOAT,
    price_incl_tax FLOAT,
    tax FLOAT,
    stock INT,
    reviews INT,
    created TIMESTAMP_NTZ DEFAULT localtimestamp(),
    updated TIMESTAMP_NTZ DEFAULT localtimestamp()
"""

# A staged batch as extraction produces it: money still text without the pound sign.
BATCH_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("upc", T.StringType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("rate", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("price_excl_tax", T.StringType()),
        T.StructField("price_incl_tax", T.StringType()),
        T.StructField("tax", T.StringType()),
        T.StructField("stock", T.IntegerType()),
        T.StructField("reviews", T.IntegerType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rate", T.IntegerType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("qnt_books", T.LongType()),
        T.StructField("stock_date", T.TimestampNTZType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
