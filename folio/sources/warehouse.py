"""A folder of versioned Parquet tables, registered in the session catalog.

Parquet has no ``MERGE`` or in-place update, and a table cannot be overwritten
from a query that reads it. So every write goes to a fresh version folder
``<root>/<table>/v<n>``, which is complete only once Spark's committer has left
``_SUCCESS`` in it. Then the catalog entry is pointed at it in one step. Readers
therefore never see a half-written table, and after a lost session the newest complete
version is found again by listing the folder; incomplete versions are ignored. Every
warehouse has a database of its own and never changes a table that it did not create.

Books are split into parts by a hash of ``upc``, and a load writes only the parts that it
changes. Each version is a partitioned table of the catalog whose partitions lie in the
newest folder of each part, old or new. ``books`` is a view of the newest version's table,
so replacing the view publishes a load as a whole.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.schema import BOOKS_COLUMNS, BOOKS_DDL, BOOKS_SCHEMA, KEY

_VERSION = re.compile(r"^v(\d{6})$")
_PART = re.compile(r"/(v\d{6})/part_of_(\d+)=(\d+)$")

# Parts of a new books table. Choose so many that one part is rewritten in seconds.
BOOK_PARTS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` committed (it holds ``_SUCCESS``)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def write_exact(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; the folder is complete when ``_SUCCESS`` appears."""
    df.write.mode(mode).parquet(path)


def _plain(path: str) -> str:
    """A path without the ``file:`` that Spark puts before local ones."""
    return re.sub(r"^file:/+", "/", path).rstrip("/")


def ddl_of(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


class Warehouse:
    """Versioned tables below ``root``, registered as ``<database>.<table>``.

    Without ``database``, the name is derived from ``root``, so every session that
    opens the folder finds its tables under the same name, and two warehouses never meet.
    ``seeds`` names, per table, an existing Parquet location that serves as the
    table's state before this warehouse wrote any version of its own; it is
    only ever read. ``parts`` counts for books that aren't stored in parts yet. With
    ``keep_changes``, every load also saves the books rows it changed (see ``changes_path``).
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None,
                 seeds: dict[str, str] | None = None, parts: int = BOOK_PARTS, keep_changes: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"shop_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        self.seeds = dict(seeds or {})
        self.parts = parts
        self.keep_changes = keep_changes
        self._staged: dict[str, str] = {}

    # -- versions -----------------------------------------------------------------

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[tuple[int, str, bool]]:
        """(number, path, complete) for every version folder, oldest first."""
        out = []
        for name in list_dir(self.spark, self.table_dir(table)):
            m = _VERSION.match(name)
            if m:
                path = f"{self.table_dir(table)}/{name}"
                out.append((int(m.group(1)), path, is_complete(self.spark, path)))
        return sorted(out)

    def latest_complete(self, table: str) -> str | None:
        """The newest committed version; a seed when none was written yet."""
        done = [p for _, p, ok in self.versions(table) if ok]
        if done:
            return done[-1]
        return self.seeds.get(table)

    def next_version_path(self, table: str) -> str:
        numbers = [n for n, _, _ in self.versions(table)]
        return f"{self.table_dir(table)}/v{(max(numbers) + 1 if numbers else 1):06d}"

    # -- catalog ------------------------------------------------------------------

    def qualified(self, table: str) -> str:
        return f"{self.database}.{table}"

    def ensure_namespace(self) -> None:
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.database}")

    def registered(self, table: str) -> bool:
        return bool(self.spark.catalog.tableExists(self.qualified(table)))

    def location(self, table: str) -> str | None:
        """Where the catalog entry points, or None when it is absent."""
        if not self.registered(table):
            return None
        properties = {row["key"]: row["value"] for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()}
        if "version" in properties:
            return properties["version"]
        rows = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}")
            .filter("col_name = 'Location'")
            .collect()
        )
        return rows[0]["data_type"] if rows else None

    def owns_entry(self, table: str) -> bool:
        """True when the registered table lives in this warehouse (or is its seed)."""
        where = self.location(table)
        if where is None:
            return False
        plain = _plain(where)
        mine = [_plain(self.root)]
        if table in self.seeds:
            mine.append(_plain(self.seeds[table]))
        return any(plain == m or plain.startswith(m + "/") for m in mine)

    def refuse_foreign(self, table: str) -> None:
        if self.registered(table) and not self.owns_entry(table):
            raise RuntimeError(f"{self.qualified(table)} is stored outside {self.root}; it is left as it is")

    def register(self, table: str, path: str, ddl: str) -> None:
        """Point the catalog entry at ``path`` in one step, creating it if absent."""
        self.ensure_namespace()
        self.refuse_foreign(table)
        name = self.qualified(table)
        if table == "books":
            columns = ", ".join(BOOKS_COLUMNS)
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('version' = '{path}') AS SELECT {columns} FROM {self.version_table(path)}")
        elif self.registered(table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{path}'")

    def publish(self, table: str, df: DataFrame, ddl: str | None = None) -> DataFrame:
        """Write ``df`` as the next version and switch the table to it once complete."""
        self.refuse_foreign(table)
        path = self.next_version_path(table)
        write_exact(df, path, mode="errorifexists")
        if not is_complete(self.spark, path):
            raise RuntimeError(f"write of {path} did not commit")
        self.register(table, path, ddl or ddl_of(df.schema))
        return self.spark.table(self.qualified(table))

    def reattach(self, table: str, ddl: str) -> bool:
        """Register the newest complete version again, e.g. in a new session."""
        path = self.latest_complete(table)
        if path is None:
            return False
        self.register(table, path, ddl)
        return True

    # -- books ----------------------------------------------------------------------

    def ensure_books(self) -> DataFrame:
        """Create the namespace and the books table if absent; an existing table is left untouched.

        A version that was completed but not switched to before a stop is taken up now.
        """
        self.ensure_namespace()
        if self.registered("books") and not self.owns_entry("books"):
            return self.spark.table(self.qualified("books"))
        newest = self.latest_complete("books")
        if newest and self.registered("books") and _plain(self.location("books")) == _plain(newest):
            return self.spark.table(self.qualified("books"))
        if not self.reattach("books", BOOKS_DDL):
            empty = self.spark.createDataFrame([], BOOKS_SCHEMA)
            self.publish("books", empty, BOOKS_DDL)
        return self.spark.table(self.qualified("books"))

    def books(self) -> DataFrame:
        return self.ensure_books()

    # -- books in parts ---------------------------------------------------------------

    def stored_parts(self, version: str) -> tuple[int, dict[int, str]]:
        """How many parts books have at a version, and the folder of each; (0, {}) if that version is stored whole."""
        complete = {path.rsplit("/", 1)[1] for _, path, ok in self.versions("books") if ok and path <= version}
        fs, pattern = _fs(self.spark, f"{self.table_dir('books')}/v*/part_of_*")
        found = [_PART.search(status.getPath().toString()) for status in (fs.globStatus(pattern) or ())]
        whole = max(complete - {m[1] for m in found if m}, default="")
        folders = {int(m[3]): f"{self.table_dir('books')}{m[0]}" for m in sorted(filter(None, found), key=lambda m: m[1]) if m[1] in complete and m[1] > whole}
        return (int(found[0][2]) if folders else 0), folders

    def version_table(self, version: str) -> str:
        """The catalog's table of one version of books, registered if it isn't yet."""
        made = _VERSION.match(version.rsplit("/", 1)[1])
        name = self.qualified(f"books_{made[0] if made else 'seed'}")
        if self.spark.catalog.tableExists(name):
            return name
        count, folders = self.stored_parts(version) if made else (0, {})
        if not folders:
            self.spark.sql(f"CREATE TABLE {name} ({BOOKS_DDL}) USING parquet LOCATION '{version}'")
            return name
        column = f"part_of_{count}"
        self.spark.sql(f"CREATE TABLE {name} ({BOOKS_DDL}, {column} INT) USING parquet PARTITIONED BY ({column}) LOCATION '{version}'")
        places = " ".join(f"PARTITION ({column} = {part}) LOCATION '{folder}'" for part, folder in folders.items())
        self.spark.sql(f"ALTER TABLE {name} ADD {places}")
        return name

    def books_at(self, version: str) -> DataFrame:
        """Books as a version holds them."""
        return self.spark.table(self.version_table(version)).select(*BOOKS_COLUMNS)

    def part_column(self, version: str) -> tuple[str, Column]:
        """Name and value of the column that books are, or will be, split by after ``version``."""
        count = self.stored_parts(version)[0] or self.parts
        return f"part_of_{count}", F.pmod(F.xxhash64(F.col(KEY).cast("string")), F.lit(count)).cast("int")

    def books_in_parts(self, version: str, parts: list[int]) -> DataFrame:
        """The books of some parts at a version; of a version that is stored whole, all books."""
        table = self.spark.table(self.version_table(version))
        column = table.columns[-1]
        return (table.where(F.col(column).isin(*parts)) if column.startswith("part_of_") else table).select(*BOOKS_COLUMNS)

    def publish_parts(self, base: str, books: DataFrame, emptied: list[int] = ()) -> str:
        """Write all books of the changed parts as a new version after ``base`` and switch to it; returns its path.

        Parts in ``emptied`` have no books any more. The other parts stay where they are.
        """
        self.refuse_foreign("books")
        column, value = self.part_column(base)
        path = self.next_version_path("books")
        for part in emptied:
            write_exact(books.limit(0), f"{path}/{column}={part}", mode="errorifexists")
        books.withColumn(column, value).hint("rebalance", column).write.mode("append").partitionBy(column).parquet(path)
        self.register("books", path, BOOKS_DDL)
        return path

    def changes_path(self, version: str) -> str:
        """Where the load that made a version saved the books it changed; they count once the version is complete."""
        return f"{self.root}/_changes/{version.rsplit('/', 1)[1]}"

    # -- staging --------------------------------------------------------------------

    def staging_table(self, run_tag: str) -> tuple[str, str]:
        """A staging table shaped like books, under a name no earlier attempt used.

        Returns (qualified name, folder). It has the column defaults of books.
        """
        self.ensure_books()
        table = f"_books_{run_tag}_{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/_staging/{table}"
        name = self.qualified(table)
        self.spark.sql(f"CREATE TABLE {name} ({BOOKS_DDL}) USING parquet LOCATION '{path}'")
        self._staged[name] = path
        return name, path

    def drop_staging(self, name: str) -> None:
        """Drop a staging table made by this run, with its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        if name in self._staged:
            delete_own(self.spark, self._staged.pop(name))
