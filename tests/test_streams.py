"""Streams give the batch jobs' answers, whatever the arrival order, and survive a restart."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from folio import jobs
from folio.plans import crawl
from folio.schema import PAGE_SCHEMA
from folio.streaming import pages as streams


def _split_into_files(spark, root, out, order):
    """Copy product_pages into ``out`` as several files, oldest or newest fetches first."""
    pages = spark.read.parquet(f"{root}/product_pages.parquet")
    by_time = F.col("fetched_at").asc() if order == "asc" else F.col("fetched_at").desc()
    ranked = pages.withColumn("_part", F.ntile(4).over(Window.orderBy(by_time)))
    for part in range(1, 5):
        ranked.filter(F.col("_part") == part).drop("_part").write.parquet(f"{out}/part{part}")
    return [f"{out}/part{p}" for p in range(1, 5)]


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_extract_equals_batch_extract(spark, sf001):
    assert _sorted(jobs.stream_extract(spark, sf001)) == _sorted(jobs.extract_products(spark, sf001))


def test_stream_extract_restart_lands_each_fetch_once(spark, sf0001, tmp_path):
    parts = _split_into_files(spark, sf0001, str(tmp_path / "src"), "desc")
    inbox = tmp_path / "inbox"
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for i, part in enumerate(parts):
        spark.read.parquet(part).write.parquet(f"{inbox}/f{i}")
        stream = streams.read_stream(spark, f"{inbox}/*", PAGE_SCHEMA, files_per_batch=1)
        streams.stream_extract(stream, sink, ckpt)  # a fresh query each time: stop, then resume from the checkpoint
    records = streams.extracted_records(spark, sink)
    quarantine = streams.extracted_quarantine(spark, sink)
    total = spark.read.parquet(f"{sf0001}/product_pages.parquet").count()
    ids = [r[0] for r in records.select("fetch_id").union(quarantine.select("fetch_id")).collect()]
    assert len(ids) == len(set(ids)) == total
    assert _sorted(records) == _sorted(jobs.extract_products(spark, sf0001))


def test_stream_latest_fetch_equals_fetch_log_in_any_order(spark, sf0001, tmp_path):
    expected = _sorted(crawl.latest_fetches(spark.read.parquet(f"{sf0001}/product_pages.parquet")))
    for order in ("asc", "desc"):
        parts = _split_into_files(spark, sf0001, str(tmp_path / f"src_{order}"), order)
        inbox = tmp_path / f"inbox_{order}"
        sink, ckpt = str(tmp_path / f"sink_{order}"), str(tmp_path / f"ckpt_{order}")
        for i, part in enumerate(parts):
            spark.read.parquet(part).write.parquet(f"{inbox}/f{i}")
            stream = streams.read_stream(spark, f"{inbox}/*", PAGE_SCHEMA, files_per_batch=1)
            streams.stream_latest_fetch(stream, sink, ckpt)
        assert _sorted(streams.latest_fetch_state(spark, sink, spark.read.parquet(f"{sf0001}/product_pages.parquet"))) == expected


def test_stream_stock_report_equals_report_after_replay(spark, sf0001):
    streamed = _sorted(jobs.stream_stock_report(spark, sf0001))
    replayed = jobs.stock_report_by_run(spark, sf0001)
    last = replayed.agg(F.max("run_id")).first()[0]
    assert streamed == _sorted(replayed.filter(F.col("run_id") == last).drop("run_id"))
