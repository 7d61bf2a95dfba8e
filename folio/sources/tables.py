"""Reading the catalogue's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


# Tables of more scan splits than this are never shuffled just to spread them.
SPREAD_SPLITS = 64


def spread(df: DataFrame) -> DataFrame:
    """Spread the scan of a small page table over every core.

    Page tables are CPU-bound (each page is searched by several regular
    expressions); a table stored as a few large row groups would otherwise run
    in a few tasks. A table of more than ``SPREAD_SPLITS`` splits is read in place
    on a cluster of any size.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(slots, SPREAD_SPLITS):
        return df.repartition(slots)
    return df


def run_started_at(spark: SparkSession, root: str, run_id: int):
    """Start time of a run, used as its load time."""
    rows = (
        read_table(spark, root, "crawl_runs")
        .filter(f"run_id = {int(run_id)}")
        .select("started_at")
        .take(1)
    )
    if not rows:
        raise ValueError(f"run {run_id} is not in crawl_runs")
    return rows[0][0]
