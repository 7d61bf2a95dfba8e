"""Loads that build on each other: the log, the history of books, bucketed books and SQL over published tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from folio import jobs
from folio.operators import report
from folio.operators.history import book_history
from folio.plans import load
from folio.plans.catch_up import catch_up
from folio.schema import BOOKS_COLUMNS, RECORD_FIELDS
from folio.session import fresh_dir
from folio.sources.bucketed import BucketedBooks


def _rows(df, columns):
    return sorted(map(repr, df.select(*columns).collect()))


def test_all_ways_to_load_two_runs_agree(spark, sf0001):
    batches = spark.read.parquet(f"{sf0001}/book_batches.parquet").where("run_id <= 2")
    started = jobs._all_started(spark, sf0001)
    wh = jobs._warehouse(spark, sf0001, "catch-up-test")
    log = catch_up(wh, batches, started, fresh_dir(spark, "by-run")).collect()
    versions = wh.versions("books")
    assert catch_up(wh, batches, started, fresh_dir(spark, "by-run")).collect() == log
    assert wh.versions("books") == versions
    assert [row.run_id for row in log] == [1, 2] and log[-1].books_after == wh.books().count()

    stored = BucketedBooks(jobs._warehouse(spark, sf0001, "bucket-test"), 4)
    stored.store(jobs.scan_books(spark, sf0001))
    for run in (1, 2):
        assert stored.load(batches.where(F.col("run_id") == run), load.timestamp_literal(started[run]), f"run {run}")
    assert _rows(stored.table(), BOOKS_COLUMNS) == _rows(wh.books(), BOOKS_COLUMNS)
    history = book_history(jobs.scan_books(spark, sf0001), batches)
    assert _rows(history.where("to_run IS NULL"), RECORD_FIELDS) == _rows(wh.books(), RECORD_FIELDS)

    load.materialize(wh, "report", report.stock_report(jobs.scan_books(spark, sf0001)))
    lag = spark.sql(jobs.REPORT_LAG_SQL, args={name: wh.qualified(name) for name in ("books", "report")})
    current = report.stock_report(wh.books()).select("rate", F.col("qnt_books").alias("current_low"))
    assert _rows(lag.where("current_low IS NOT NULL"), ["rate", "current_low"]) == _rows(current, ["rate", "current_low"])
