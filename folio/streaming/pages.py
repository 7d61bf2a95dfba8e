"""Product pages and staged batches read as streams.

Sources are folders of Parquet files read with Structured Streaming; the
stream's checkpoint records which files each micro-batch took. Sinks are
folders written per micro-batch id: a micro-batch that is run again after a
stop (same files, same id) overwrites exactly what its first run wrote, so
every input row lands exactly once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.operators.report import stock_report
from folio.operators.validate import BatchRejected
from folio.plans import crawl, load
from folio.plans.extract import FETCH_COLUMNS, records_and_reasons
from folio.schema import BATCH_SCHEMA, PAGE_SCHEMA, RECORD_FIELDS
from folio.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, table: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder as a stream, or one ``table`` of a folder of tables, be it a file or a folder of parts."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may name a single file, which a stream otherwise refuses.
    return reader.parquet(f"{folder}/{table}.parque[t]" if table else folder)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# -- records and quarantine -------------------------------------------------------------


def stream_extract(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Extract every arriving product fetch into ``<sink>/outcome=records`` or ``<sink>/outcome=quarantine``.

    One pass per micro-batch writes both outcomes, partitioned by outcome and
    batch id, with dynamic partition overwrite so a replayed batch replaces
    only its own folders.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        marked = records_and_reasons(batch.select(*PAGE_SCHEMA.fieldNames()), keep=FETCH_COLUMNS)
        outcome = F.when(F.size("reasons") == 0, F.lit("records")).otherwise(F.lit("quarantine"))
        (marked.withColumn("outcome", outcome).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("outcome", "batch_id").parquet(sink))

    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def extracted_records(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).filter(F.col("outcome") == "records").select(*FETCH_COLUMNS, *RECORD_FIELDS)


def extracted_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).filter(F.col("outcome") == "quarantine").select(*FETCH_COLUMNS, "reasons")


# -- latest fetch per run and URL -------------------------------------------------------


def stream_latest_fetch(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Keep, in the stream's keyed state, which fetch is best per (run, url) and write each update.

    The state store holds the fetch's id and time and the number of attempts, not the
    page, and survives restarts through the checkpoint. Fetches may arrive in any order,
    since the best fetch is a maximum and the attempt count a sum.
    """
    rank = F.struct(F.col("html").isNotNull().alias("good"), "fetched_at", "fetch_id")
    state = stream.select("run_id", "url", rank.alias("rank")).groupBy("run_id", "url").agg(
        F.max("rank").alias("best"), F.count(F.lit(1)).alias("attempts")
    )

    def write(updates: DataFrame, batch_id: int) -> None:
        (updates.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink))

    return _run(state.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def latest_fetch_state(spark: SparkSession, sink: str, product: DataFrame) -> DataFrame:
    """The current state, the update of the newest micro-batch per key, with page bodies from the fetch log ``product``."""
    newest = spark.read.parquet(sink).groupBy("run_id", "url").agg(
        F.max_by(F.struct("best.fetch_id", "attempts"), F.col("batch_id")).alias("s")
    )
    return crawl.with_bodies(newest.select("run_id", "url", "s.*"), product)


# -- loading as batches arrive ------------------------------------------------------------


def _keep_rows(rows: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Save a micro-batch's rows by run, replacing those of an earlier try, and return all rows saved so far."""
    (rows.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "batch_id").parquet(store))
    return rows.sparkSession.read.schema(T.StructType([*rows.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(store)


def _load_runs(warehouse: Warehouse, kept: DataFrame, batch_id: int, started: dict[int, object], as_batch=lambda rows: rows) -> None:
    """Load the runs that a micro-batch brought rows of, each with all its rows so far, in run order.

    Later runs are loaded again after them, so that late rows of an old run don't replace
    newer values. Rejected runs are reported and skipped.
    """
    first = kept.filter(F.col("batch_id") == batch_id).agg(F.min("run_id")).first()[0]
    runs = kept.filter(F.col("run_id") >= F.lit(first)).select("run_id").distinct().collect() if first is not None else []
    for run_id in sorted(row["run_id"] for row in runs):
        rows = as_batch(kept.filter(F.col("run_id") == F.lit(run_id)).drop("batch_id"))
        try:
            load.load_batch(warehouse, rows.select(*BATCH_SCHEMA.fieldNames()), load.timestamp_literal(started[run_id]), f"run{run_id}")
        except BatchRejected as err:
            log.warning("streamed batch of run %s rejected: %s", run_id, err)


def stream_refresh(stream: DataFrame, warehouse: Warehouse, started: dict[int, object], checkpoint: str,
                   available_now: bool = True):
    """Extract, validate and upsert product pages as they arrive.

    Each page is extracted once, when it arrives, and its record is kept beside the
    checkpoint. The latest good fetch of each URL gives a run's records, which are loaded
    all or nothing like a staged batch, whatever micro-batches they came in.
    """
    def latest_good(marked: DataFrame) -> DataFrame:
        latest = crawl.latest_records(marked, ["run_id", "site_id", "url"]).filter(F.size("reasons") == 0)
        return latest.select(*[F.col(f.name).cast(f.dataType) for f in BATCH_SCHEMA.fields])

    def write(pages: DataFrame, batch_id: int) -> None:
        good = pages.select(*PAGE_SCHEMA.fieldNames()).filter(F.col("html").isNotNull())
        marked = records_and_reasons(good, keep=["run_id", "site_id", "url", "fetched_at", "fetch_id"])
        _load_runs(warehouse, _keep_rows(marked, batch_id, f"{checkpoint}-rows"), batch_id, started, latest_good)

    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def stream_stock_report(stream: DataFrame, warehouse: Warehouse, started: dict[int, object], checkpoint: str,
                        available_now: bool = True):
    """Load staged batches as they stream in and store the refreshed stock report after each micro-batch.

    A run that arrives in several micro-batches is checked and loaded with all its rows so far.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = _keep_rows(batch.select(*BATCH_SCHEMA.fieldNames()), batch_id, f"{checkpoint}-rows")
        _load_runs(warehouse, kept, batch_id, started)
        load.materialize(warehouse, "results", stock_report(warehouse.books()), refresh=True)

    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)
