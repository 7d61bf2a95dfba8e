"""One crawl-and-load cycle, safe to stop at any point and run again.

Every attempt at a run gets its own folder ``<warehouse>/_runs/run=<R>/<attempt>``
holding, in order of writing:

* ``base``: the books version the attempt merges into;
* ``batch/``: every kept link with its fields and reasons, split into
  ``outcome=records`` (the batch) and ``outcome=quarantine`` (the pages that failed
  extraction, with the fields that failed); complete once ``_SUCCESS`` is present;
* ``done``: the books version that was published, or ``rejected``.

Every attempt merges into the latest complete version of books, so loads made
since an earlier attempt stopped are kept; merging a batch twice with the same load
time changes nothing. If the newest attempt of the run is still open, its batch is
reused when that was written completely. A run that succeeds or is rejected closes
all of its attempts, so a later run extracts its pages again. Books is published in
one step, and the stored report is written only when absent.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.operators.report import stock_report
from folio.operators.validate import BatchRejected, check_batch
from folio.plans import crawl, load
from folio.schema import BATCH_SCHEMA
from folio.sources.warehouse import Warehouse, _fs, is_complete, list_dir, path_exists


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


@dataclass
class Attempt:
    path: str
    base: str | None
    batch_saved: bool

    @property
    def batch(self) -> str:
        """Every kept link with its reasons, written as ``outcome=records`` and ``outcome=quarantine``."""
        return f"{self.path}/batch"

    def read_batch(self, spark: SparkSession) -> DataFrame:
        """The good records of the saved batch; the bad pages beside them are left out."""
        schema = T.StructType([*BATCH_SCHEMA.fields, T.StructField("outcome", T.StringType())])
        return spark.read.schema(schema).parquet(self.batch).where("outcome IS NULL OR outcome = 'records'").drop("outcome")


def attempts_dir(warehouse: Warehouse, run_id: int) -> str:
    return f"{warehouse.root}/_runs/run={run_id}"


def open_attempts(warehouse: Warehouse, run_id: int) -> list[str]:
    """Folders of the run's attempts that neither published nor were rejected, oldest first."""
    spark, root, found = warehouse.spark, attempts_dir(warehouse, run_id), []
    for name in list_dir(spark, root):
        path = f"{root}/{name}"
        if read_marker(spark, f"{path}/done") is None:
            fs, jpath = _fs(spark, path)
            found.append((fs.getFileStatus(jpath).getModificationTime(), path))
    return [path for _, path in sorted(found)]


def stopped_attempt(warehouse: Warehouse, run_id: int) -> Attempt | None:
    """The newest open attempt of the run, if any."""
    found = open_attempts(warehouse, run_id)
    if not found:
        return None
    spark, path = warehouse.spark, found[-1]
    return Attempt(path, read_marker(spark, f"{path}/base"), is_complete(spark, f"{path}/batch"))


def close_attempts(warehouse: Warehouse, run_id: int, outcome: str) -> None:
    for path in open_attempts(warehouse, run_id):
        write_marker(warehouse.spark, f"{path}/done", outcome)


def extracted_batch(runs: DataFrame, listing: DataFrame, product: DataFrame, sites: DataFrame):
    """(batch, quarantine) for the kept links of the given fetch logs, the batch in the staged layout."""
    records, bad = crawl.scrape(runs, listing, product, sites)
    return as_batch(records), bad


def as_batch(records: DataFrame) -> DataFrame:
    return records.select(*[F.col(f.name).cast(f.dataType) for f in BATCH_SCHEMA.fields])


def save_extraction(runs: DataFrame, listing: DataFrame, product: DataFrame, sites: DataFrame, attempt: "Attempt") -> None:
    """Extract once and write the batch, with the quarantine beside it, in one pass."""
    scraped = crawl.scrape_marked(runs, listing, product, sites)
    staged = scraped.withColumns({f.name: F.col(f.name).cast(f.dataType) for f in BATCH_SCHEMA.fields})
    crawl.save_marked(staged, attempt.batch)


def run_was_stopped(runs: DataFrame, run_id: int) -> bool:
    """True when the run table shows the run started but never finished (``running``, no ``finished_at``)."""
    row = runs.filter(F.col("run_id") == F.lit(run_id)).select("finished_at", "status").take(1)
    return bool(row) and (row[0]["finished_at"] is None or row[0]["status"] == "running")


@dataclass
class RefreshResult:
    books: DataFrame
    version: str
    attempt: str
    resumed: bool


def refresh_catalog(warehouse: Warehouse, runs: DataFrame, sites: DataFrame, listing: DataFrame,
                    product: DataFrame, run_id: int, now: Column, refresh_report: bool = False,
                    broadcast_limit: int = load.BROADCAST_BATCH_ROWS) -> RefreshResult:
    """Crawl, extract, validate and upsert run ``run_id``; returns the new books table.

    ``listing`` and ``product`` may hold other runs; only ``run_id``'s fetches
    are used. A rejected batch raises before anything is staged, leaving books
    unchanged.
    """
    spark = warehouse.spark
    warehouse.ensure_books()
    prior = stopped_attempt(warehouse, run_id)
    attempt = Attempt(f"{attempts_dir(warehouse, run_id)}/{uuid.uuid4().hex}", None, False)
    attempt.base = warehouse.latest_complete("books")
    write_marker(spark, f"{attempt.path}/base", attempt.base)

    source = prior if prior is not None and prior.batch_saved else attempt
    if source is attempt:
        mine = F.col("run_id") == F.lit(run_id)
        save_extraction(runs, listing.filter(mine), product.filter(mine), sites, attempt)
    batch = source.read_batch(spark)

    try:
        check_batch(batch, what=f"batch of run {run_id}")
    except BatchRejected:
        close_attempts(warehouse, run_id, "rejected")
        raise
    name, _ = warehouse.staging_table(f"run{run_id}")
    try:
        load.staged_rows(batch, now).write.insertInto(name)
        version = load.merge_staged(warehouse, spark.table(name), now, broadcast_limit=broadcast_limit, base=attempt.base)
    finally:
        warehouse.drop_staging(name)
    close_attempts(warehouse, run_id, version)
    books = warehouse.books()
    load.materialize(warehouse, "results", stock_report(books), refresh=refresh_report)
    return RefreshResult(books, version, attempt.path, prior is not None)
