"""Merging a batch into the keyed books table: update matches, insert new keys, delete nothing.

Values are chosen by presence flags, never by ``coalesce``, so a null in the
batch overwrites a stored value. Two physical plans give the same rows:

* the batch is small (its staged size is checked against a limit): it is
  broadcast, the books table is read once in place and never shuffled, and only
  its key column takes part in the semi join that finds the new keys;
* otherwise one sort-merge full outer join on ``upc`` shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators.validate import as_books
from folio.schema import BOOKS_COLUMNS, RECORD_FIELDS

_NEW = "_in_batch"
_OLD = "_in_books"


def _renamed_batch(batch: DataFrame) -> DataFrame:
    return batch.select(
        F.col("upc"), *[F.col(c).alias(f"new_{c}") for c in RECORD_FIELDS if c != "upc"], F.lit(True).alias(_NEW)
    )


def _merged_columns(now: Column, touch_updated: bool) -> list[Column]:
    matched = F.col(_NEW).isNotNull()
    existed = F.col(_OLD).isNotNull()
    cols = [F.col("upc")]
    for c in RECORD_FIELDS[1:]:
        cols.append(F.when(matched, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c))
    cols.append(F.when(existed, F.col("created")).otherwise(now).alias("created"))
    if touch_updated:
        cols.append(F.when(matched, now).otherwise(F.col("updated")).alias("updated"))
    else:
        cols.append(F.when(existed, F.col("updated")).otherwise(now).alias("updated"))
    return cols


def update_matched(books: DataFrame, batch: DataFrame, broadcast_batch: bool = False,
                   now: Column | None = None) -> DataFrame:
    """Every books row; rows whose key is in the batch take its ten values, nulls included.

    ``batch`` must hold each key at most once. With ``now`` given, matched rows
    also get ``updated = now``.
    """
    right = _renamed_batch(batch.select(*RECORD_FIELDS))
    if broadcast_batch:
        right = F.broadcast(right)
    joined = books.withColumn(_OLD, F.lit(True)).join(right, "upc", "left")
    touch = now is not None
    return joined.select(*_merged_columns(now if touch else F.col("created"), touch))


def new_rows(batch: DataFrame, books: DataFrame, now: Column, broadcast_batch: bool = False) -> DataFrame:
    """Batch rows whose key matches no books key, stamped ``created = updated = now``.

    A null key matches nothing and is kept; repeated batch rows are all kept.
    """
    if broadcast_batch:
        # Only the books keys that are also in the (small) batch are needed;
        # the semi join against the broadcast batch keys never shuffles books.
        seen = books.select("upc").join(F.broadcast(batch.select("upc").distinct()), "upc", "left_semi")
    else:
        seen = books.select("upc")
    return as_books(batch.join(seen, "upc", "left_anti"), now)


def upsert(books: DataFrame, batch: DataFrame, now: Column, touch_updated: bool = False,
           broadcast_batch: bool = False) -> DataFrame:
    """Merge a conformed batch with unique, non-null keys into books by ``upc``.

    Matched rows take all ten batch values and keep ``created`` (and
    ``updated`` unless ``touch_updated``); new keys get both stamps set to
    ``now``; books rows absent from the batch are unchanged. Upserting the same
    batch twice equals upserting it once.
    """
    records = batch.select(*RECORD_FIELDS)
    if broadcast_batch:
        kept = update_matched(books, records, broadcast_batch=True, now=now if touch_updated else None)
        return kept.unionByName(new_rows(records, books, now, broadcast_batch=True))
    joined = books.withColumn(_OLD, F.lit(True)).join(_renamed_batch(records), "upc", "full")
    return joined.select(*_merged_columns(now, touch_updated)).select(*BOOKS_COLUMNS)


def upsert_counts(books: DataFrame, batches: DataFrame, by: str = "run_id") -> DataFrame:
    """For each batch applied alone to books: keys updated, keys inserted, rows untouched.

    Keys are de-duplicated per batch first, then matched against the books keys
    in one join; the books row count is a one-row aggregate beside it.
    """
    keys = batches.select(by, "upc").distinct()
    known = books.select("upc").withColumn(_OLD, F.lit(1))
    per_batch = keys.join(known, "upc", "left").groupBy(by).agg(
        F.count(F.when(F.col("upc").isNotNull() & F.col(_OLD).isNotNull(), F.lit(1))).alias("updated"),
        F.count(F.when(F.col("upc").isNotNull() & F.col(_OLD).isNull(), F.lit(1))).alias("inserted"),
    )
    total = books.agg(F.count(F.lit(1)).alias("_books"))
    return per_batch.crossJoin(F.broadcast(total)).select(
        by,
        F.col("updated").cast("bigint").alias("updated"),
        F.col("inserted").cast("bigint").alias("inserted"),
        (F.col("_books") - F.col("updated")).cast("bigint").alias("untouched"),
        (F.col("_books") + F.col("inserted")).cast("bigint").alias("result_rows"),
    )


# Expected SQL (DuckDB dialect, tables registered as views) for the merges
# above, applied to one run's conformed batch with that run's start as ``now``.


def _batch_cte(run: int) -> str:
    from folio.operators.validate import CONFORMED_BATCH_SQL

    return (
        f"conformed AS ({CONFORMED_BATCH_SQL}), batch AS (SELECT * FROM conformed WHERE run_id = {run}), "
        f"now_ AS (SELECT started_at AS now FROM crawl_runs WHERE run_id = {run})"
    )


_TEN = ["upc", "item_type", "category", "rate", "price", "price_excl_tax", "price_incl_tax", "tax", "stock", "reviews"]


def update_matched_sql(run: int) -> str:
    picks = ", ".join(f"CASE WHEN b.upc IS NOT NULL THEN b.{c} ELSE k.{c} END AS {c}" for c in _TEN[1:])
    return f"""
WITH {_batch_cte(run)}
SELECT k.upc, {picks}, k.created, k.updated
FROM books k LEFT JOIN batch b ON k.upc = b.upc
"""


def new_rows_sql(run: int) -> str:
    return f"""
WITH {_batch_cte(run)}
SELECT {', '.join('b.' + c for c in _TEN)}, now AS created, now AS updated
FROM batch b, now_
WHERE NOT EXISTS (SELECT 1 FROM books k WHERE k.upc = b.upc)
"""


def upsert_sql(run: int, touch_updated: bool = False) -> str:
    picks = ", ".join(f"CASE WHEN b.upc IS NOT NULL THEN b.{c} ELSE k.{c} END AS {c}" for c in _TEN[1:])
    updated = "CASE WHEN b.upc IS NOT NULL THEN now ELSE k.updated END" if touch_updated else \
        "CASE WHEN k.upc IS NOT NULL THEN k.updated ELSE now END"
    return f"""
WITH {_batch_cte(run)}
SELECT coalesce(k.upc, b.upc) AS upc, {picks},
       CASE WHEN k.upc IS NOT NULL THEN k.created ELSE now END AS created,
       {updated} AS updated
FROM books k FULL OUTER JOIN batch b ON k.upc = b.upc, now_
"""


UPSERT_COUNTS_SQL = """
WITH keys AS (SELECT DISTINCT run_id, upc FROM book_batches),
     marked AS (SELECT k.run_id, k.upc, b.upc IS NOT NULL AS found
                FROM keys k LEFT JOIN (SELECT upc FROM books) b ON k.upc = b.upc),
     per_run AS (SELECT run_id,
                        count(CASE WHEN upc IS NOT NULL AND found THEN 1 END) AS updated,
                        count(CASE WHEN upc IS NOT NULL AND NOT found THEN 1 END) AS inserted
                 FROM marked GROUP BY run_id),
     total AS (SELECT count(*) AS n FROM books)
SELECT run_id, CAST(updated AS BIGINT) AS updated, CAST(inserted AS BIGINT) AS inserted,
       CAST(n - updated AS BIGINT) AS untouched, CAST(n + inserted AS BIGINT) AS result_rows
FROM per_run, total
"""
