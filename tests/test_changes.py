"""Taking runs back out of books, and a database copy that follows each load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folio import jobs
from folio.plans import load
from folio.plans.catch_up import catch_up
from folio.plans.retract import retract_run
from folio.schema import BOOKS_COLUMNS
from folio.session import fresh_dir


def rows(df):
    return sorted(map(repr, df.select(*BOOKS_COLUMNS).collect()))


@pytest.fixture(scope="module")
def few(spark, sf001):
    """Four runs, the third of which is rejected, and their load times; one book has a space after its code."""
    runs = F.col("run_id").isin(1, 2, 5, 6)
    batches = spark.read.parquet(f"{sf001}/book_batches.parquet").where(runs)
    first = batches.where("run_id = 2").agg(F.min("upc")).first()[0]
    more = batches.where((F.col("run_id") == 2) & (F.col("upc") == first)).withColumn("upc", F.concat("upc", F.lit(" "))).withColumn("stock", F.lit(1))
    return batches.unionByName(more), {run: at for run, at in jobs._all_started(spark, sf001).items() if run in (1, 2, 5, 6)}


def replayed(spark, root, batches, started, without=()):
    wh = jobs._warehouse(spark, root, "replayed")
    kept = {run: at for run, at in started.items() if run not in without}
    return rows(load.replay_batches(wh, batches, kept, fresh_dir(spark, "by-run")).books)


def test_retracted_runs_leave_no_trace(spark, sf001, few):
    batches, started = few
    wh = jobs._warehouse(spark, sf001, "retract")
    catch_up(wh, batches, started, fresh_dir(spark, "by-run"))
    full = rows(wh.books())
    assert retract_run(wh, batches, started, 5).changed == 0 == retract_run(wh, batches, started, 99).removed
    assert rows(wh.books()) == full
    done = retract_run(wh, batches, started, 2)
    assert rows(done.books) == replayed(spark, sf001, batches, started, {2}) != full and done.removed > 0
    again = retract_run(wh, batches, started, 2)
    assert (again.removed, again.changed) == (0, 0)
    catch_up(wh, batches, started, fresh_dir(spark, "by-run"))  # doesn't bring the run back
    assert rows(wh.books()) == rows(done.books)
    for run in (6, 1):
        retract_run(wh, batches, started, run)
    assert rows(wh.books()) == rows(jobs.scan_books(spark, sf001))
