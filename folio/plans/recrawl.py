"""Choosing which product pages to fetch next, by how likely their price has changed since it was last seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE = ["site_id", "url"]


def _days(start: Column, end: Column) -> Column:
    return (F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / F.lit(86_400_000_000)


def price_changes(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per page its first and last sighting, the last run that saw it, and how often its price changed between runs.

    ``sightings`` has run_id, site_id, url and price. Where a run saw several prices on a page,
    the highest counts, so a page has one row per run whatever the number of sightings.
    """
    seen = sightings.where("price IS NOT NULL").groupBy(*PAGE, "run_id").agg(F.max("price").alias("price"))
    dated = seen.join(F.broadcast(runs.select("run_id", F.col("started_at").alias("at"))), "run_id")
    in_order = Window.partitionBy(*PAGE).orderBy("at", "run_id")
    changed = dated.withColumn("changed", (F.col("price") != F.lag("price").over(in_order)).cast("long"))
    return changed.groupBy(*PAGE).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max(F.struct("at", "run_id")).alias("last_run"), F.coalesce(F.sum("changed"), F.lit(0)).alias("changes"))


def recrawl_plan(sightings: DataFrame, runs: DataFrame, at: Column, requests: int) -> DataFrame:
    """The ``requests`` pages that have most likely a new price at the time ``at``: site_id, url, rank, changes and chance.

    Prices are taken to change at random times, each page at a rate of its own. A page seen for a
    short time says little about its rate, so each one is counted as if it had also been watched
    for the mean time between changes of all pages, with one change. Only pages that their
    site's latest run still saw are chosen.
    """
    pages = price_changes(sightings, runs).withColumn("days", _days(F.col("first"), F.col("last")))
    usual = pages.agg((F.sum("days") / F.nullif(F.sum("changes"), F.lit(0))).alias("usual_days"))  # one row
    latest = pages.groupBy("site_id").agg(F.max("last_run").alias("last_run"))
    rate = F.coalesce((F.col("changes") + 1) / F.nullif(F.col("days") + F.col("usual_days"), F.lit(0.0)), F.lit(0.0))
    likely = (
        pages.join(latest, ["site_id", "last_run"], "left_semi").crossJoin(F.broadcast(usual))
        .select(*PAGE, "changes", (1 - F.exp(-rate * _days(F.col("last"), at))).alias("chance"))
    )
    order = [F.desc("chance"), "site_id", "url"]
    chosen = likely.orderBy(*order).limit(requests)
    return chosen.select(*PAGE, F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "changes", "chance")
