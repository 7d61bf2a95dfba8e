"""The crawl-and-load cycle: expected rows, idempotence, rejection and restart after a stop."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from folio import jobs
from folio.operators import merge, validate
from folio.operators.validate import BatchRejected
from folio.plans import refresh
from folio.session import fresh_dir
from folio.sources.tables import table_path
from folio.sources.warehouse import Warehouse


def _rows(df):
    return sorted(map(tuple, df.select(*jobs.BOOKS_COLUMNS).collect()))


def _warehouse(spark, root):
    return Warehouse(spark, fresh_dir(spark, "refresh-test"), seeds={"books": table_path(root, "books")})


def test_refresh_equals_upsert_of_scraped_batch(spark, sf001):
    books = jobs.refresh_catalog(spark, sf001, 14)
    batch = jobs.scrape_products(spark, sf001, run=14)
    conformed = validate.conform(batch)
    started = jobs._now(spark, sf001, 14)
    expected = merge.upsert(spark.read.parquet(f"{sf001}/books.parquet"), conformed, started)
    assert _rows(books) == _rows(expected)
    assert books.count() == books.select("upc").distinct().count()


def test_refresh_twice_gives_the_same_table(spark, sf001):
    wh = _warehouse(spark, sf001)
    first = _rows(jobs.refresh_catalog(spark, sf001, 14, warehouse=wh))
    again = _rows(jobs.refresh_catalog(spark, sf001, 14, warehouse=wh))
    assert first == again
    assert spark.table(wh.qualified("results")).count() > 0


def test_rejected_run_leaves_books_unchanged(spark, sf001):
    wh = _warehouse(spark, sf001)
    before = _rows(wh.books())
    with pytest.raises(BatchRejected):
        jobs.refresh_catalog(spark, sf001, 15, warehouse=wh)
    assert _rows(wh.books()) == before


def test_restart_after_a_stop_equals_one_run(spark, sf001):
    uninterrupted = _rows(jobs.refresh_catalog(spark, sf001, 16))
    wh = _warehouse(spark, sf001)
    wh.ensure_books()
    # A stopped attempt: base recorded, batch saved, a staging folder and a half-written books version left behind.
    runs, listing, product, sites = jobs._crawl_inputs(spark, sf001, 16)
    attempt = f"{refresh.attempts_dir(wh, 16)}/{uuid.uuid4().hex}"
    refresh.write_marker(spark, f"{attempt}/base", wh.latest_complete("books"))
    batch, _ = refresh.extracted_batch(runs, listing, product, sites)
    batch.write.parquet(f"{attempt}/batch")
    batch.limit(5).write.parquet(f"{wh.root}/_staging/_books_run16_stopped")
    half = wh.next_version_path("books")
    spark.read.parquet(f"{sf001}/books.parquet").limit(3).write.parquet(half)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark.sparkContext._jsc.hadoopConfiguration()).delete(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{half}/_SUCCESS"), False)
    # The session lost its catalog entry.
    spark.sql(f"DROP DATABASE {wh.database} CASCADE")
    resumed = refresh.refresh_catalog(Warehouse(spark, wh.root, seeds=wh.seeds), runs, sites, listing, product, 16,
                                      jobs._now(spark, sf001, 16))
    assert resumed.resumed
    assert _rows(resumed.books) == uninterrupted
    again = jobs.refresh_restart(spark, sf001, 16, warehouse=Warehouse(spark, wh.root, seeds=wh.seeds))
    assert _rows(again) == uninterrupted


def test_inserted_rows_get_the_run_start(spark, sf001):
    books = jobs.refresh_catalog(spark, sf001, 16)
    started = spark.read.parquet(f"{sf001}/crawl_runs.parquet").filter("run_id = 16").first()["started_at"]
    known = spark.read.parquet(f"{sf001}/books.parquet").select("upc")
    new = books.join(known, "upc", "left_anti")
    assert new.count() > 0
    assert new.filter((F.col("created") != F.lit(started)) | (F.col("updated") != F.lit(started))).count() == 0


def test_run_table_marks_the_stopped_run(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/crawl_runs.parquet")
    assert refresh.run_was_stopped(runs, 16) and not refresh.run_was_stopped(runs, 14)


def test_rerun_of_a_stopped_run_keeps_later_loads(spark, sf0001):
    wh = _warehouse(spark, sf0001)
    first = {row.upc for row in jobs.refresh_catalog(spark, sf0001, 14, warehouse=wh).collect()}
    attempt = f"{refresh.attempts_dir(wh, 14)}/stopped"
    refresh.write_marker(spark, f"{attempt}/base", wh.latest_complete("books"))
    later = wh.books().limit(1).withColumn("upc", F.lit("loaded later"))
    wh.publish("books", wh.books().unionByName(later))
    again = {row.upc for row in jobs.refresh_catalog(spark, sf0001, 14, warehouse=wh).collect()}
    assert again == first | {"loaded later"}
    assert refresh.stopped_attempt(wh, 14) is None


def test_all_violations_are_saved(spark, sf0001):
    batch = spark.read.parquet(f"{sf0001}/book_batches.parquet").limit(1)
    keys = spark.range(100).select(F.concat(F.lit("key"), "id").alias("upc"))
    repeated = keys.unionByName(keys).crossJoin(batch.drop("upc")).select(*batch.columns)
    with pytest.raises(validate.BatchRejected) as error:
        validate.check_batch(repeated)
    assert error.value.counts["repeated_keys"] == 100
    assert spark.read.parquet(error.value.violations).filter("rows = 2").count() == 100


def test_a_crawl_without_links_changes_nothing(spark, sf0001):
    wh = _warehouse(spark, sf0001)
    runs, sites, listing, product = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("crawl_runs", "sites", "catalog_pages", "product_pages"))
    before = wh.ensure_books().count()
    result = refresh.refresh_catalog(wh, runs, sites, listing.filter("page_no > 1"), product, 14, F.current_timestamp())
    assert result.books.count() == before


def _with_a_bare_tile(spark, root, folder):
    """The tables of ``root``, where every first listing page begins with one more tile, which holds no link."""
    bare = '<li class="col-xs-6 col-sm-4 col-md-3 col-lg-3"><p>sold out</p></li>'
    for name in ("books", "crawl_runs", "sites", "product_pages", "catalog_pages"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "catalog_pages":
            table = table.withColumn("html", F.when(F.col("page_no") == 1, F.concat(F.lit(bare), "html")).otherwise(F.col("html")))
        table.write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{root}/book_batches.parquet").where("run_id = 1").write.parquet(f"{folder}/book_batches.parquet")
    return str(folder)


def test_a_tile_without_a_link_does_not_stop_a_refresh(spark, sf0001, tmp_path):
    root = _with_a_bare_tile(spark, sf0001, tmp_path / "shop")
    assert _rows(jobs.refresh_catalog(spark, root, 14)) == _rows(jobs.refresh_catalog(spark, sf0001, 14))


def test_a_tile_without_a_link_does_not_stop_a_restart(spark, sf0001, tmp_path):
    root = _with_a_bare_tile(spark, sf0001, tmp_path / "shop")
    assert _rows(jobs.refresh_restart(spark, root, 16)) == _rows(jobs.refresh_catalog(spark, sf0001, 16))


def test_a_tile_without_a_link_does_not_stop_catching_up(spark, sf0001, tmp_path):
    root = _with_a_bare_tile(spark, sf0001, tmp_path / "shop")
    found = {row.run_id: (row.source, row.rows) for row in jobs.catch_up_loads(spark, root).collect()}
    records = {row.run_id: row["count"] for row in jobs.scrape_products(spark, sf0001).groupBy("run_id").count().collect()}
    assert {run: rows for run, (source, rows) in found.items() if source == "pages"} == records and found[1][0] == "batch"
