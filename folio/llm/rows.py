"""Helpers shared by the operators: text as bytes, session settings, and Arrow columns as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.sources.tables import read_table

#: Separates words: space, tab, newline, vertical tab, form feed and carriage return; bytes.split() does the same.
SPACES = r"[\x20\x09-\x0D]+"


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def documents(spark, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def total_bytes(docs: DataFrame, column: str = "text") -> int:
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def joined_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column end to end, and where each begins, with the end last."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks) if values.num_chunks else pa.array([], values.type)
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return text, bounds - bounds[0]


def spread_evenly(df: DataFrame, *columns: str) -> DataFrame:
    """The rows dealt out evenly in the session's number of shuffle partitions, whatever their keys."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def slices_by_bytes(batches, column: str, size: int):
    """The rows of Arrow batches in slices whose texts hold about ``size`` bytes; a longer text is a slice of its own."""
    for batch in batches:
        bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))])
        begin = 0
        while begin < len(batch):
            end = max(int(np.searchsorted(bounds, bounds[begin] + size, "right")) - 1, begin + 1)
            yield batch.slice(begin, end - begin)
            begin = end
