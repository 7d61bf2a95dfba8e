"""Typing and checking a staged batch before it may touch the books table.

A batch is loaded all or nothing: one null or repeated key, over-long text or
malformed money text rejects the whole batch. The checks are aggregations with
map-side partial combining, so a hot key (even a third of all rows) is folded
inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.values import is_plain_decimal, money_value, too_long
from folio.schema import BOOKS_COLUMNS, MONEY_COLUMNS, RECORD_FIELDS, TEXT_LIMITS
from folio.session import fresh_dir


class BatchRejected(ValueError):
    """Raised when a batch breaks the books table's rules.

    ``counts`` has the number of violations of each kind and ``violations`` the path
    of a Parquet table with all of them: upc, rows and bad (the rules broken).
    """

    def __init__(self, message: str, counts: dict, violations: str):
        super().__init__(f"{message}; all violations are in {violations}")
        self.counts = counts
        self.violations = violations


def bad_money(col_name: str) -> Column:
    return F.col(col_name).isNotNull() & ~F.coalesce(is_plain_decimal(F.col(col_name)), F.lit(False))


def violation_flags(df: DataFrame) -> list[tuple[str, Column]]:
    """(column, rule broken) pairs in column order."""
    flags = [("upc", F.col("upc").isNull() | too_long(F.col("upc"), TEXT_LIMITS["upc"]))]
    flags.append(("item_type", too_long(F.col("item_type"), TEXT_LIMITS["item_type"])))
    flags.append(("category", too_long(F.col("category"), TEXT_LIMITS["category"])))
    flags += [(c, bad_money(c)) for c in MONEY_COLUMNS]
    return flags


def conform(batch: DataFrame) -> DataFrame:
    """Cast a staged batch to the books types and list, per row, the columns that break a rule.

    Money text that is a plain decimal after stripping white space becomes a
    4-byte float; anything else (a thousands comma, a currency sign) becomes
    null and is named in ``bad``. Null money text is not flagged.
    """
    flags = violation_flags(batch)
    bad = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]))
    typed = {c: money_value(F.col(c)) for c in MONEY_COLUMNS}
    typed["price"] = F.col("price").cast("float")
    out = [typed.get(c, F.col(c)).alias(c) for c in batch.columns]
    return batch.select(*out, bad.alias("bad"))


def key_violations(batch: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Null and repeated keys per batch, with how many rows carry each.

    Comparison is exact: case and trailing spaces matter, and identical
    repeated rows count as repeats.
    """
    by = by or ["run_id"]
    return (
        batch.groupBy(*by, "upc")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("upc").isNull() | (F.col("rows") > 1))
    )


def batch_rejections(batch: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per batch: row count, the count of each kind of violation, and whether it is rejected."""
    by = by or ["run_id"]
    long_row = too_long(F.col("upc"), TEXT_LIMITS["upc"])
    long_row = long_row | too_long(F.col("item_type"), TEXT_LIMITS["item_type"])
    long_row = long_row | too_long(F.col("category"), TEXT_LIMITS["category"])
    money_row = F.lit(False)
    for c in MONEY_COLUMNS:
        money_row = money_row | bad_money(c)
    per_key = batch.groupBy(*by, "upc").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(long_row.cast("long")).alias("long_n"),
        F.sum(money_row.cast("long")).alias("money_n"),
    )
    counts = per_key.groupBy(*by).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("upc").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
        F.count(F.when(F.col("upc").isNotNull() & (F.col("n") > 1), F.lit(1))).alias("repeated_keys"),
        F.sum("long_n").alias("long_values"),
        F.sum("money_n").alias("bad_money"),
    )
    kinds = ["null_keys", "repeated_keys", "long_values", "bad_money"]
    rejected = F.greatest(*[F.col(k) for k in kinds]) > 0
    return counts.select(*by, *[F.col(c).cast("bigint").alias(c) for c in ["rows"] + kinds], rejected.alias("rejected"))


def violations(batch: DataFrame, by: list[str]) -> DataFrame:
    """Every null, repeated or otherwise bad key per batch, with its rows and the rules broken; no rows for good batches."""
    keys = key_violations(batch, by).select(
        *by, "upc", "rows", F.array(F.when(F.col("upc").isNull(), "null key").otherwise("repeated key")).alias("bad"))
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in violation_flags(batch)]))
    values = batch.select(*by, "upc", F.lit(1).cast("bigint").alias("rows"), broken.alias("bad")).filter("upc IS NOT NULL AND size(bad) > 0")
    return keys.unionByName(values)


def save_violations(batch: DataFrame) -> str:
    """Write the violations of a single batch to a new table; returns its path."""
    path = fresh_dir(batch.sparkSession, "violations")
    violations(batch.withColumn("_batch", F.lit(0)), ["_batch"]).drop("_batch").write.parquet(path)
    return path


def check_batch(batch: DataFrame, what: str = "batch") -> None:
    """Validate a whole batch before any write; raise :class:`BatchRejected` with all violations if there are any."""
    row = batch_rejections(batch.withColumn("_batch", F.lit(0)), by=["_batch"]).first()
    if row is None or not row["rejected"]:
        return
    counts = {k: int(row[k]) for k in ["rows", "null_keys", "repeated_keys", "long_values", "bad_money"]}
    raise BatchRejected(
        f"{what} rejected: {counts['null_keys']} null keys, {counts['repeated_keys']} repeated keys, "
        f"{counts['long_values']} rows with over-long text, {counts['bad_money']} rows with bad money "
        f"out of {counts['rows']} rows", counts, save_violations(batch))


def check_unique_keys(batch: DataFrame, what: str = "batch") -> None:
    """Fail when a key is null or repeated (the merge must find at most one row per key)."""
    bad = key_violations(batch.select("upc").withColumn("_batch", F.lit(0)), by=["_batch"]).count()
    if bad:
        raise BatchRejected(f"{what} has {bad} null or repeated keys", {"keys": bad}, save_violations(batch))


def as_books(conformed: DataFrame, now: Column) -> DataFrame:
    """A conformed batch in the books layout, stamped with the load time."""
    return conformed.select(*RECORD_FIELDS, now.alias("created"), now.alias("updated")).select(*BOOKS_COLUMNS)


# Expected SQL (DuckDB dialect, tables registered as views) for the checks above.

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_PLAIN = "regexp_full_match(" + _TRIM + ", '[+-]?[0-9]+(\\.[0-9]+)?')"
_LONG = "coalesce(length(rtrim({c}, ' ')) > {n}, false)"

CONFORMED_BATCH_SQL = f"""
SELECT run_id, site_id, url, upc, item_type, category, rate, CAST(price AS REAL) AS price,
       {', '.join(f"CASE WHEN {_PLAIN.format(c=c)} THEN CAST({_TRIM.format(c=c)} AS REAL) END AS {c}"
                  for c in ['price_excl_tax', 'price_incl_tax', 'tax'])},
       stock, reviews,
       list_filter([
           CASE WHEN upc IS NULL OR {_LONG.format(c='upc', n=25)} THEN 'upc' END,
           CASE WHEN {_LONG.format(c='item_type', n=25)} THEN 'item_type' END,
           CASE WHEN {_LONG.format(c='category', n=50)} THEN 'category' END,
           {', '.join(f"CASE WHEN {c} IS NOT NULL AND NOT {_PLAIN.format(c=c)} THEN '{c}' END"
                      for c in ['price_excl_tax', 'price_incl_tax', 'tax'])}
       ], lambda x: x IS NOT NULL) AS bad
FROM book_batches
"""

KEY_VIOLATIONS_SQL = """
SELECT run_id, upc, CAST(count(*) AS BIGINT) AS rows
FROM book_batches GROUP BY run_id, upc
HAVING upc IS NULL OR count(*) > 1
"""

BATCH_REJECTIONS_SQL = f"""
WITH flagged AS (
    SELECT run_id, upc,
           {_LONG.format(c='upc', n=25)} OR {_LONG.format(c='item_type', n=25)}
               OR {_LONG.format(c='category', n=50)} AS long_row,
           {' OR '.join(f"({c} IS NOT NULL AND NOT {_PLAIN.format(c=c)})"
                        for c in ['price_excl_tax', 'price_incl_tax', 'tax'])} AS money_row
    FROM book_batches),
per_key AS (
    SELECT run_id, upc, count(*) AS n, sum(CAST(long_row AS BIGINT)) AS long_n,
           sum(CAST(money_row AS BIGINT)) AS money_n
    FROM flagged GROUP BY run_id, upc),
counts AS (
    SELECT run_id, CAST(sum(n) AS BIGINT) AS rows,
           CAST(sum(CASE WHEN upc IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_keys,
           CAST(count(CASE WHEN upc IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT) AS repeated_keys,
           CAST(sum(long_n) AS BIGINT) AS long_values,
           CAST(sum(money_n) AS BIGINT) AS bad_money
    FROM per_key GROUP BY run_id)
SELECT *, greatest(null_keys, repeated_keys, long_values, bad_money) > 0 AS rejected FROM counts
"""
