"""The states that each book passed through, from the batches that were loaded into books."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.validate import batch_rejections, conform
from folio.schema import RECORD_FIELDS


def book_history(books: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per book and unbroken stretch of equal states, with the runs that began and ended it.

    ``from_run`` is null for states that ``books`` held before the first run, ``to_run``
    for current ones. Rejected batches change nothing. An accepted batch holds a book at
    most once, so a book has at most one row per run to put in order.
    """
    accepted = batch_rejections(batches).where(~F.col("rejected")).select("run_id")
    loaded = conform(batches).join(accepted, "run_id", "left_semi").select(F.col("run_id").alias("from_run"), *RECORD_FIELDS)
    known = books.select(F.lit(None).cast("bigint").alias("from_run"), *RECORD_FIELDS)
    in_order = Window.partitionBy("upc").orderBy(F.col("from_run").asc_nulls_first())
    state = F.struct(*RECORD_FIELDS[1:])
    changes = (
        known.unionByName(loaded)
        .withColumn("same", F.lag(state).over(in_order).eqNullSafe(state))
        .where(~F.col("same"))
    )
    return changes.select("upc", "from_run", F.lead("from_run").over(in_order).alias("to_run"), *RECORD_FIELDS[1:])
