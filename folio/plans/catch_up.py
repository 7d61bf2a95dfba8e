"""A lasting books table that is brought up to date run by run, with a log of its loads.

The log has one small file per run, written before the run's books version. It names
that version, and counts only once the version is complete. So a stop at any point
leaves either a run that is fully loaded and logged or one that is loaded again.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.validate import BatchRejected
from folio.plans import load
from folio.plans.refresh import read_marker, write_marker
from folio.sources.warehouse import Warehouse, is_complete, list_dir

log = logging.getLogger(__name__)

LOG_SCHEMA = "run_id bigint, source string, rows bigint, accepted boolean, updated bigint, inserted bigint, books_after bigint"


def load_log(warehouse: Warehouse) -> dict[int, dict]:
    """What each run's load did, by run."""
    spark, folder, found = warehouse.spark, f"{warehouse.root}/_loads", {}
    for name in list_dir(spark, folder):
        entry = json.loads(read_marker(spark, f"{folder}/{name}/entry.json") or "{}")
        if entry and (not entry["version"] or is_complete(spark, entry["version"])):
            found[entry["run_id"]] = entry
    return found


def log_table(warehouse: Warehouse) -> DataFrame:
    """The log of loads as a table, one row per run."""
    columns = [column.split()[0] for column in LOG_SCHEMA.split(", ")]
    rows = [tuple(entry[c] for c in columns) for _, entry in sorted(load_log(warehouse).items())]
    return warehouse.spark.createDataFrame(rows, LOG_SCHEMA)


def load_run(warehouse: Warehouse, batch: DataFrame, source: str, run_id: int, started_at) -> dict:
    """Load one run's batch into the warehouse's books, all or nothing, and log it."""
    books = warehouse.books()
    before = books.count()
    per_key = batch.groupBy("upc").agg(F.count(F.lit(1)).alias("n")).join(books.select("upc", F.lit(1).alias("held")), "upc", "left")
    rows, updated, inserted = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("held"), F.count(F.when(F.col("held").isNull(), 1))).first()
    entry = {"run_id": run_id, "source": source, "rows": rows, "accepted": True, "updated": updated, "inserted": inserted,
             "books_after": before + inserted, "version": None, "violations": None}
    marker = f"{warehouse.root}/_loads/run={run_id}/entry.json"
    if rows:
        entry["version"] = warehouse.next_version_path("books")
        write_marker(warehouse.spark, marker, json.dumps(entry))
        try:
            load.load_batch(warehouse, batch, load.timestamp_literal(started_at), f"run{run_id}")
            return entry
        except BatchRejected as error:
            log.warning("run %s rejected: %s", run_id, error)
            entry |= {"accepted": False, "updated": 0, "inserted": 0, "books_after": before, "version": None, "violations": error.violations}
    write_marker(warehouse.spark, marker, json.dumps(entry))
    return entry


def catch_up(warehouse: Warehouse, batches: DataFrame, started: dict[int, object], by_run_path: str,
             crawled: set[int] = frozenset(), scrape: Callable[[int], DataFrame] | None = None,
             after_run: Callable[[int], None] | None = None) -> DataFrame:
    """Load every run that the log lacks, in run order, and return the log.

    A run's batch is its rows of ``batches``; for runs of ``crawled`` without any,
    ``scrape`` extracts it from the archived pages. ``started`` has the load time of
    each run. Missing runs are copied to ``by_run_path`` in one pass, so that each load
    reads its own files only. ``after_run`` is called after each load.
    """
    staged = {row.run_id for row in batches.select("run_id").distinct().collect()}
    missing = sorted((staged | set(crawled)) - set(load_log(warehouse)))
    if staged & set(missing):
        wanted = batches.where(F.col("run_id").isin(*(staged & set(missing))))
        batches = load.partition_by_run(warehouse.spark, wanted, by_run_path)
    for run_id in missing:
        batch = batches.where(F.col("run_id") == F.lit(run_id)) if run_id in staged else scrape(run_id)
        load_run(warehouse, batch, "batch" if run_id in staged else "pages", run_id, started[run_id])
        if after_run:
            after_run(run_id)
    return log_table(warehouse)
