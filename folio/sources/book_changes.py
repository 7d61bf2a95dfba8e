"""The changes of books as a stream.

    spark.dataSource.register(BookChanges)
    spark.readStream.format("book_changes").option("path", warehouse.root).option("after", 12).load()

The stream's offsets are the versions of books. A version's changes are read once its load
is complete, so a reader never sees half a load. They come from the files that loads save
(``Warehouse(keep_changes=True)``): following the changes never reads books itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from folio.schema import BOOKS_SCHEMA

BOOK = T.StructType([T.StructField(field.name, field.dataType) for field in BOOKS_SCHEMA.fields])  # all of it is null where there is no book
CHANGES_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("upc", T.StringType()),
    T.StructField("before", BOOK),
    T.StructField("after", BOOK),
])


@dataclass
class ChangeFile(InputPartition):
    version: int
    path: str


class BookChangesReader(DataSourceStreamReader):
    def __init__(self, root: str, after: int):
        self.root, self.after = root, after

    def _list(self, folder: str) -> list[fs.FileInfo]:
        store, path = fs.FileSystem.from_uri(f"{self.root}/{folder}")
        return store.get_file_info(fs.FileSelector(path, allow_not_found=True))

    def _complete(self, folder: str) -> bool:
        return any(entry.base_name == "_SUCCESS" for entry in self._list(folder))

    def _versions(self, after: int) -> list[int]:
        """Complete versions of books after a given one, in order."""
        names = [entry.base_name for entry in self._list("books") if entry.base_name.startswith("v")]
        return sorted(int(name[1:]) for name in names if int(name[1:]) > after and self._complete(f"books/{name}"))

    def initialOffset(self) -> dict:
        return {"version": self.after}

    def latestOffset(self) -> dict:
        return {"version": max(self._versions(self.after), default=self.after)}

    def partitions(self, start: dict, end: dict) -> list[ChangeFile]:
        found = []
        for version in self._versions(start["version"]):
            if version > end["version"]:
                break
            folder = f"_changes/v{version:06d}"
            if not self._complete(folder):
                raise ValueError(f"The load that made version {version} of books saved no changes; start after it, from a copy of that version.")
            found += [ChangeFile(version, entry.path) for entry in self._list(folder) if entry.base_name.endswith(".parquet")]
        return found

    def read(self, partition: ChangeFile):
        store, _ = fs.FileSystem.from_uri(self.root)
        schema = to_arrow_schema(CHANGES_SCHEMA)
        with store.open_input_file(partition.path) as file:
            for batch in pq.ParquetFile(file).iter_batches(batch_size=10_000):
                columns = [pa.repeat(pa.scalar(partition.version, pa.int64()), len(batch)), *(batch[name].cast(schema.field(name).type) for name in schema.names[1:])]
                yield pa.record_batch(columns, schema=schema)


class BookChanges(DataSource):
    """Options: ``path``, the warehouse's folder, and ``after``, the version that the reader already has (0: from the first load on)."""

    @classmethod
    def name(cls) -> str:
        return "book_changes"

    def schema(self) -> T.StructType:
        return CHANGES_SCHEMA

    def streamReader(self, schema: T.StructType) -> BookChangesReader:
        return BookChangesReader(self.options["path"], int(self.options.get("after", 0)))
