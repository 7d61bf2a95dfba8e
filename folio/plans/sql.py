"""Spark SQL over the catalogue tables: ad-hoc queries and saved one-statement files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.sources.tables import read_table

CATALOGUE_TABLES = ["books", "book_batches", "crawl_runs", "sites", "catalog_pages", "product_pages"]


def register_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Make the folder's tables queryable by name as temporary views."""
    names = names or CATALOGUE_TABLES
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return names


def adhoc_query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run the caller's SQL, with named ``:parameters`` bound from ``args``; the result stays lazy."""
    return spark.sql(sql, args=args or None)


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, from any file system the cluster can reach."""
    rows = spark.read.text(path, wholetext=True).collect()
    return rows[0][0] if rows else ""


def single_statement(text: str) -> str:
    """The file's one statement, without a trailing semicolon.

    A second statement is left in place, so Spark's parser rejects it.
    """
    body = text.strip()
    if body.endswith(";"):
        body = body[:-1].rstrip()
    return body


def run_sql_file(spark: SparkSession, path: str, args: dict | None = None) -> DataFrame:
    """Run a saved single-statement SQL file for its effect and return Spark's result of it."""
    return run_statement(spark, read_text(spark, path), args)


def run_statement(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    return spark.sql(single_statement(text), args=args or None)
