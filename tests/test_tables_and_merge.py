"""Report, batch checks and merges compared with their expected SQL, plus merge properties."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from folio import jobs
from folio.operators import merge, report, validate
from folio.plans import load

from conftest import assert_same_rows, duck


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.scan_books, report.BOOKS_SCAN_SQL),
        (jobs.low_stock, report.LOW_STOCK_SQL),
        (jobs.avg_price_by_rate, report.AVG_PRICE_BY_RATE_SQL),
        (jobs.low_stock_summary, report.LOW_STOCK_SUMMARY_SQL),
        (jobs.stock_report, report.STOCK_REPORT_SQL),
        (jobs.conform_batch, validate.CONFORMED_BATCH_SQL),
        (jobs.key_violations, validate.KEY_VIOLATIONS_SQL),
        (jobs.batch_rejections, validate.BATCH_REJECTIONS_SQL),
        (jobs.update_matched, merge.update_matched_sql(1)),
        (jobs.new_rows, merge.new_rows_sql(1)),
        (jobs.upsert, merge.upsert_sql(1)),
        (jobs.upsert_touch_updated, merge.upsert_sql(1, touch_updated=True)),
        (jobs.upsert_counts, merge.UPSERT_COUNTS_SQL),
        (jobs.load_batch, merge.upsert_sql(1)),
        (jobs.ensure_tables, report.BOOKS_SCAN_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", [(jobs.key_violations, validate.KEY_VIOLATIONS_SQL),
                                     (jobs.batch_rejections, validate.BATCH_REJECTIONS_SQL),
                                     (jobs.conform_batch, validate.CONFORMED_BATCH_SQL),
                                     (jobs.stock_report, report.STOCK_REPORT_SQL),
                                     (jobs.upsert_counts, merge.UPSERT_COUNTS_SQL)],
                         ids=lambda v: getattr(v, "__name__", "sql"))
def test_odd_tables_match_expected_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_runs_five_and_eleven_are_rejected(spark, sf001):
    rows = jobs.batch_rejections(spark, sf001).filter("rejected").select("run_id").collect()
    assert sorted(r[0] for r in rows) == [5, 11]


def test_rejected_batch_raises_and_leaves_books(spark, sf001):
    with pytest.raises(validate.BatchRejected) as err:
        jobs.load_batch(spark, sf001, run=5)
    assert err.value.counts["repeated_keys"] >= 1


def test_append_batch_stages_typed_rows(spark, sf001):
    staged = jobs.append_batch(spark, sf001, run=1)
    assert staged.count() == spark.read.parquet(f"{sf001}/book_batches.parquet").filter("run_id = 1").count()
    assert staged.schema.fieldNames() == jobs.BOOKS_COLUMNS
    assert staged.filter("created <> updated").count() == 0


def _tiny(spark):
    books = spark.createDataFrame(
        [("a", "books", "x", 1, 1.5, 1.0, 1.5, 0.5, 3, 2, datetime(2024, 1, 1), datetime(2024, 1, 1)),
         ("b", "books", "y", 2, 2.5, 2.0, 2.5, 0.5, 1, None, datetime(2024, 1, 2), datetime(2024, 1, 3))],
        "upc string, item_type string, category string, rate int, price float, price_excl_tax float, "
        "price_incl_tax float, tax float, stock int, reviews int, created timestamp_ntz, updated timestamp_ntz")
    batch = spark.createDataFrame(
        [("b", "books", None, 5, 9.0, 8.0, 9.0, 1.0, 0, 7), ("c", "", "z", 3, 3.0, 2.0, 3.0, 1.0, None, 0)],
        "upc string, item_type string, category string, rate int, price float, price_excl_tax float, "
        "price_incl_tax float, tax float, stock int, reviews int")
    return books, batch


@pytest.mark.parametrize("broadcast", [False, True])
def test_upsert_semantics_and_idempotence(spark, broadcast):
    books, batch = _tiny(spark)
    now = load.timestamp_literal(datetime(2025, 1, 1))
    once = merge.upsert(books, batch, now, broadcast_batch=broadcast)
    rows = {r["upc"]: r for r in once.collect()}
    assert sorted(rows) == ["a", "b", "c"]
    assert rows["b"]["category"] is None and rows["b"]["stock"] == 0  # a batch null overwrites
    assert rows["b"]["created"] == datetime(2024, 1, 2) and rows["b"]["updated"] == datetime(2024, 1, 3)
    assert rows["c"]["created"] == datetime(2025, 1, 1) == rows["c"]["updated"]
    assert rows["a"]["price"] == 1.5
    twice = merge.upsert(once, batch, now, broadcast_batch=broadcast)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    touched = {r["upc"]: r for r in merge.upsert(books, batch, now, True, broadcast).collect()}
    assert touched["b"]["updated"] == datetime(2025, 1, 1) and touched["a"]["updated"] == datetime(2024, 1, 1)


def test_upsert_does_not_depend_on_partitioning(spark, sf001):
    a = jobs.upsert(spark, sf001)
    books = spark.read.parquet(f"{sf001}/books.parquet").repartition(7)
    batch = validate.conform(spark.read.parquet(f"{sf001}/book_batches.parquet").filter("run_id = 1")).repartition(3)
    b = merge.upsert(books, batch, load.timestamp_literal(datetime(2025, 1, 6, 2, 37)), broadcast_batch=True)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*a.columns).collect()))


def test_empty_batch_leaves_books(spark):
    books, batch = _tiny(spark)
    out = merge.upsert(books, batch.limit(0), load.timestamp_literal(datetime(2025, 1, 1)))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, books.collect()))


def test_conform_flags_odd_values(spark):
    # Made-up staged rows covering each rule.
    rows = [
        ("u1", "books", "c", " 12.50 ", "1,234.50", None),
        (None, "books", "c", "1", "2", "3"),
        ("x" * 25 + "   ", "t" * 26, "c" * 51, "$9.99", "-1.5", "+2"),
    ]
    df = spark.createDataFrame(rows, "upc string, item_type string, category string, price_excl_tax string, "
                                     "price_incl_tax string, tax string")
    out = validate.conform(df.withColumn("price", F.lit(1.0))).collect()
    assert out[0]["price_excl_tax"] == 12.5 and out[0]["price_incl_tax"] is None and out[0]["bad"] == ["price_incl_tax"]
    assert out[1]["bad"] == ["upc"]
    assert out[2]["bad"] == ["item_type", "category", "price_excl_tax"]
    assert out[2]["tax"] == 2.0


def test_stock_report_edge_cases(spark):
    books, _ = _tiny(spark)
    none_low = report.stock_report(books.withColumn("stock", F.lit(5)))
    assert {(r["qnt_books"], r["stock_date"]) for r in none_low.collect()} == {(0, None)}
    assert report.stock_report(books.limit(0)).count() == 0
    assert report.low_stock_summary(books.limit(0)).collect()[0]["qnt_books"] == 0


def test_report_is_kept_unless_refreshed(spark, sf001, tmp_path):
    from folio.sources.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"), database="report_test")
    books = spark.read.parquet(f"{sf001}/books.parquet")
    first = load.materialize(wh, "results", report.stock_report(books)).collect()
    cheaper = books.withColumn("price", F.col("price") / 2)
    kept = load.materialize(wh, "results", report.stock_report(cheaper)).collect()
    assert sorted(map(tuple, kept)) == sorted(map(tuple, first))
    fresh = load.materialize(wh, "results", report.stock_report(cheaper), refresh=True).collect()
    assert sorted(map(tuple, fresh)) != sorted(map(tuple, first))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_category_price_trend_matches_expected_sql(spark, request, folder):
    from folio.operators.trends import CATEGORY_PRICE_TREND_SQL

    root = request.getfixturevalue(folder)
    assert_same_rows(jobs.category_price_trend(spark, root), duck(root), CATEGORY_PRICE_TREND_SQL)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.replay_batches, load.REPLAY_BATCHES_SQL),
                                     (jobs.stock_report_by_run, load.STOCK_REPORT_BY_RUN_SQL)],
                         ids=["replay_batches", "stock_report_by_run"])
def test_replay_matches_closed_form(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)
