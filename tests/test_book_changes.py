"""The stream of changes rebuilds books, from any version on and over restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from folio import jobs
from folio.plans import load
from folio.schema import BOOKS_COLUMNS
from folio.session import fresh_dir
from folio.streaming.books import books_after, save_changes


def rows(df):
    return sorted(map(repr, df.select(*BOOKS_COLUMNS).collect()))


def test_changes_rebuild_books(spark, sf001):
    batches, started = spark.read.parquet(f"{sf001}/book_batches.parquet"), jobs._all_started(spark, sf001)
    wh = jobs._warehouse(spark, sf001, "followed", keep_changes=True)
    wh.books()
    first, sink, checkpoint = wh.books_at(wh.latest_complete("books")), fresh_dir(spark, "changes"), fresh_dir(spark, "checkpoint")

    def load_runs(*runs):
        kept = {run: started[run] for run in runs}
        return load.replay_batches(wh, batches, kept, fresh_dir(spark, "by-run")).versions

    assert save_changes(wh, sink, checkpoint).count() == 0
    load_runs(1, 2)
    assert rows(books_after(first, save_changes(wh, sink, checkpoint))) == rows(wh.books()) != rows(first)
    middle, version = rows(wh.books()), wh.latest_complete("books")
    load_runs(6)
    saved = save_changes(wh, sink, checkpoint)
    assert rows(books_after(first, saved)) == rows(wh.books()) != middle
    assert saved.count() == saved.select("version", "upc").distinct().count() == save_changes(wh, sink, checkpoint).count()

    number = int(version.rsplit("/v", 1)[1])
    later = save_changes(wh, fresh_dir(spark, "changes"), fresh_dir(spark, "checkpoint"), after=number)
    assert rows(books_after(wh.books_at(version), later)) == rows(wh.books())
    assert later.agg(F.min("version")).first()[0] > number


def test_a_load_without_saved_changes_is_no_silent_gap(spark, sf001):
    wh = jobs._warehouse(spark, sf001, "unfollowed")
    batch = spark.read.parquet(f"{sf001}/book_batches.parquet").where("run_id = 1")
    load.load_batch(wh, batch, F.lit("2025-01-06 00:00:00").cast("timestamp_ntz"), "run1")
    with pytest.raises(StreamingQueryException, match="saved no changes"):
        save_changes(wh, fresh_dir(spark, "changes"), fresh_dir(spark, "checkpoint"))
