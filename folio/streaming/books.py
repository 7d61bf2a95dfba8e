"""Following the books table: its changes as a stream, and copies of books that are kept up to date from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.changes import apply_changes
from folio.sources.book_changes import CHANGES_SCHEMA, BookChanges
from folio.sources.warehouse import Warehouse, path_exists


def read_changes(warehouse: Warehouse, after: int = 0) -> DataFrame:
    """A stream of version, upc, and the books row before and after, for every change later than version ``after``."""
    warehouse.spark.dataSource.register(BookChanges)
    return warehouse.spark.readStream.format("book_changes").option("path", warehouse.root).option("after", after).load()


def save_changes(warehouse: Warehouse, sink: str, checkpoint: str, after: int = 0) -> DataFrame:
    """Append all changes that the sink lacks, each once, also after a restart; returns all changes saved so far.

    The checkpoint holds the version reached; ``after`` counts at the first call only.
    """
    spark = warehouse.spark
    query = read_changes(warehouse, after).writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(CHANGES_SCHEMA).parquet(sink) if path_exists(spark, sink) else spark.createDataFrame([], CHANGES_SCHEMA)


def books_after(books: DataFrame, changes: DataFrame) -> DataFrame:
    """A copy of books brought up to date by all changes made since; of several changes of a book, the last counts."""
    last = changes.groupBy("upc").agg(F.max_by(F.struct("after"), "version").alias("last"))
    return apply_changes(books, last.select("upc", "last.after"))
