"""Books stored in buckets by ``upc``, so that a load moves only the batch.

Each load writes the merged table as a new bucketed version beside the old one. The
join reads the stored buckets as they are and shuffles the batch to match them; its
result is already dealt by bucket, so writing it back needs no shuffle either.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame

from folio.operators.merge import upsert
from folio.operators.validate import BatchRejected, check_batch, conform
from folio.schema import BOOKS_COLUMNS
from folio.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class BucketedBooks:
    """The bucketed books table of a warehouse. Choose ``buckets`` so that one fits into a task's memory."""

    def __init__(self, warehouse: Warehouse, buckets: int = 16):
        self.warehouse, self.buckets, self.version = warehouse, buckets, 0
        warehouse.ensure_namespace()

    @property
    def name(self) -> str:
        return self.warehouse.qualified(f"books_by_upc_{self.version:06d}")

    def table(self) -> DataFrame:
        return self.warehouse.spark.table(self.name)

    def store(self, books: DataFrame) -> None:
        """Write a new version of the table and read from it from now on."""
        version = self.version + 1
        name = f"books_by_upc_{version:06d}"
        (books.select(*BOOKS_COLUMNS).write.format("parquet").bucketBy(self.buckets, "upc").sortBy("upc")
         .option("path", self.warehouse.table_dir(name)).saveAsTable(self.warehouse.qualified(name)))
        self.version = version

    def merged(self, batch: DataFrame, now: Column) -> DataFrame:
        return upsert(self.table(), conform(batch), now)

    def load(self, batch: DataFrame, now: Column, what: str) -> bool:
        """Check a batch and upsert it; a rejected one is reported and changes nothing."""
        try:
            check_batch(batch, what)
        except BatchRejected as error:
            log.warning("%s", error)
            return False
        self.store(self.merged(batch, now))
        return True
