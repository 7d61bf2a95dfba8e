"""Loads that write only the parts of books they change, and what is kept of their changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from folio import jobs
from folio.operators import report, validate
from folio.plans import load
from folio.schema import BOOKS_COLUMNS
from folio.session import fresh_dir
from folio.sources.warehouse import Warehouse

def now():
    return load.timestamp_literal(datetime(2025, 5, 1))


def rows(df):
    return sorted(map(repr, df.select(*BOOKS_COLUMNS).collect()))


def files(df):
    return set(df.inputFiles())


def small_batch(spark, root, upcs):
    staged = spark.read.parquet(f"{root}/book_batches.parquet").where("run_id = 1").limit(1)
    return spark.createDataFrame([(u,) for u in upcs], "upc string").crossJoin(staged.drop("upc")).select(*staged.columns)


def test_books_stored_whole_replace_all_parts(spark, sf001):
    wh = Warehouse(spark, fresh_dir(spark, "parts"), parts=4)
    load.load_batch(wh, small_batch(spark, sf001, ["a", "b", "c", "d", "e"]), now(), "a")
    wh.publish("books", wh.books().where("upc = 'b'"))
    assert [r.upc for r in wh.books().collect()] == ["b"]
    load.load_batch(wh, small_batch(spark, sf001, ["f"]), now(), "b")
    assert sorted(r.upc for r in wh.books().collect()) == ["b", "f"]


def test_report_follows_from_changes(spark, sf001):
    wh = jobs._warehouse(spark, sf001, "running-report", keep_changes=True)
    wh.books()
    load.sums_at(wh, wh.latest_complete("books"))
    staged = spark.read.parquet(f"{sf001}/book_batches.parquet")
    for run in (1, 2, 5, 7):  # run 5 is rejected
        try:
            version = load.load_batch(wh, staged.where(F.col("run_id") == run), now(), f"run{run}").version
        except validate.BatchRejected:
            continue
        con = duck(sf001)
        con.register("now", wh.books().toArrow())
        assert_same_rows(load.reports_by_version(wh, {run: version}).drop("run_id"), con, report.STOCK_REPORT_SQL.replace("FROM books", "FROM now"))
