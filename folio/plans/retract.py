"""Taking a bad run back out of books after later runs have been loaded on top of it.

Only the books that the run held are worked out again: each gets the values of the last other
run that held it, or those from before the first load. The parts of books without any of them
stay as they are. The work gives the same result when it is repeated, so a stop at any
point is mended by retracting the run again.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.changes import apply_changes, change_counts
from folio.operators.validate import conform
from folio.plans.catch_up import load_log
from folio.plans.refresh import write_marker
from folio.schema import BOOKS_COLUMNS, RECORD_FIELDS
from folio.session import fresh_dir
from folio.sources.warehouse import Warehouse


@dataclass
class Retraction:
    books: DataFrame
    removed: int
    changed: int


def state_without(start: DataFrame, batches: DataFrame, keys: DataFrame, started: dict[int, object]) -> DataFrame:
    """The books rows that ``keys`` (upc) have after loading ``batches`` in run order into ``start``; none for unknown ones."""
    last = conform(batches.join(keys, "upc", "left_semi")).groupBy("upc").agg(
        F.max_by(F.struct(*RECORD_FIELDS), "run_id").alias("new"), F.min("run_id").alias("first_run"))
    times = batches.sparkSession.createDataFrame(sorted(started.items()), "first_run long, since timestamp_ntz")  # one row per run
    loaded = last.join(F.broadcast(times), "first_run", "left").select("upc", "new", "since")
    known = start.join(keys, "upc", "left_semi").select("upc", F.struct(*BOOKS_COLUMNS).alias("old"))
    values = [F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in RECORD_FIELDS[1:]]
    stamps = [F.when(F.col("old").isNotNull(), F.col(f"old.{c}")).otherwise(F.col("since")).alias(c) for c in ("created", "updated")]
    return known.join(loaded, "upc", "full").select("upc", *values, *stamps)


def retract_run(warehouse: Warehouse, batches: DataFrame, started: dict[int, object], run_id: int) -> Retraction:
    """Publish books as if ``run_id`` had never been loaded, and log it, so that later loads skip the run.

    ``batches`` has the staged rows of all loaded runs, and ``started`` their load times. A run
    that was rejected, never loaded or retracted before changes nothing.
    """
    entries, spark = load_log(warehouse), warehouse.spark
    if not entries.get(run_id, {}).get("accepted"):
        return Retraction(warehouse.books(), 0, 0)
    base = warehouse.latest_complete("books")
    start = warehouse.seeds.get("books") or warehouse.versions("books")[0][1]
    others = [run for run, entry in entries.items() if entry["accepted"] and run != run_id]
    keys = batches.where(F.col("run_id") == run_id).select("upc").distinct()
    parts = [row[0] for row in keys.select(warehouse.part_column(base)[1]).distinct().collect()]
    books = warehouse.books_in_parts(base, parts)
    after = state_without(warehouse.books_at(start), batches.where(F.col("run_id").isin(others)), keys, started)
    before = books.join(keys, "upc", "left_semi").select("upc", F.struct(*BOOKS_COLUMNS).alias("before"))
    changes = before.join(after.select("upc", F.struct(*BOOKS_COLUMNS).alias("after")), "upc", "left").where("NOT before <=> after")
    path = warehouse.changes_path(warehouse.next_version_path("books")) if warehouse.keep_changes else fresh_dir(spark, "retracted")
    changes.write.mode("overwrite").parquet(path)
    changes = spark.read.parquet(path)
    _, changed, removed = change_counts(changes)
    if changed or removed:
        left = apply_changes(books, changes)
        column = warehouse.part_column(base)[1]
        emptied = sorted(set(parts) - {row[0] for row in left.select(column).distinct().collect()}) if removed else []
        warehouse.publish_parts(base, left, emptied)
    write_marker(spark, f"{warehouse.root}/_loads/run={run_id}/entry.json", json.dumps(entries[run_id] | {"accepted": False, "retracted": True}))
    return Retraction(warehouse.books(), removed, changed)
