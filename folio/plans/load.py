"""Loading staged batches into books: check, stage, merge, publish.

The order of steps is what makes a load safe to retry:

1. the whole batch is validated before anything is written;
2. it is appended to a staging table whose name is fresh to the attempt;
3. the staged rows are merged with the parts of books that they belong to;
4. these parts are written as a new version and the catalog switched to it;
5. the staging table is dropped.

A stopped attempt leaves at most a staging folder and an incomplete version,
neither of which a later attempt reads.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.changes import load_changes
from folio.operators.merge import upsert
from folio.operators.running_report import add_changes, report_from_sums, report_sums
from folio.operators.validate import BatchRejected, as_books, check_batch, conform
from folio.schema import BOOKS_COLUMNS, BOOKS_DDL, BOOKS_SCHEMA, RECORD_FIELDS, REPORT_SCHEMA
from folio.sources.warehouse import Warehouse, ddl_of, is_complete

log = logging.getLogger(__name__)

# Most rows of a staged batch that the merge broadcasts instead of shuffling books. The length limits
# of its text columns keep a row below 600 bytes in memory, so this is at most 60 MB.
BROADCAST_BATCH_ROWS = 100_000


def timestamp_literal(ts) -> Column:
    """A wall-clock time as a ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def staged_rows(batch: DataFrame, now: Column) -> DataFrame:
    """A staged batch in the books layout, matched by column name.

    Money becomes 4-byte floats as ``conform`` types it; books columns the
    batch lacks take their defaults: the load time for ``created`` and
    ``updated``, null otherwise.
    """
    typed = conform(batch) if "bad" not in batch.columns else batch
    cols = []
    for f in BOOKS_SCHEMA.fields:
        if f.name in typed.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in ("created", "updated"):
            cols.append(now.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return typed.select(*cols)


def append_batch(warehouse: Warehouse, batch: DataFrame, now: Column, run_tag: str) -> tuple[str, str]:
    """Check a batch, then bulk-append it to a fresh staging table: all rows or none.

    Returns the staging table's name and folder. A rejected batch raises
    :class:`BatchRejected` before the staging table is written.
    """
    check_batch(batch, what=f"batch {run_tag}")
    name, path = warehouse.staging_table(run_tag)
    staged_rows(batch, now).select(*BOOKS_COLUMNS).write.insertInto(name)
    return name, path


@dataclass
class LoadResult:
    books: DataFrame
    version: str
    staged: str


def merge_staged(warehouse: Warehouse, staged: DataFrame, now: Column,
                 touch_updated: bool = False, broadcast_limit: int = BROADCAST_BATCH_ROWS,
                 base: str | None = None) -> str:
    """Upsert staged rows into books (the newest version unless ``base`` names one) and publish a new version.

    Only the parts of books that staged rows belong to are read and written; without staged rows
    there is no new version. The staged batch is broadcast when it has at most ``broadcast_limit``
    rows; otherwise both sides are shuffled on ``upc``.
    """
    warehouse.books()
    base = base or warehouse.latest_complete("books")
    rows, parts = staged.agg(F.count(F.lit(1)), F.collect_set(warehouse.part_column(base)[1])).first()
    if not rows:
        return base
    books, small, batch = warehouse.books_in_parts(base, parts), rows <= broadcast_limit, staged.select(*RECORD_FIELDS)
    if warehouse.keep_changes:
        changes = load_changes(books, batch, now, touch_updated, broadcast_batch=small)
        changes.write.mode("overwrite").parquet(warehouse.changes_path(warehouse.next_version_path("books")))
    merged = upsert(books, batch, now, touch_updated=touch_updated, broadcast_batch=small)
    return warehouse.publish_parts(base, merged.select(*BOOKS_COLUMNS))


def load_batch(warehouse: Warehouse, batch: DataFrame, now: Column, run_tag: str,
               touch_updated: bool = False, broadcast_limit: int = BROADCAST_BATCH_ROWS) -> LoadResult:
    """Validate one batch all or nothing and upsert it into books by ``upc``."""
    name, path = append_batch(warehouse, batch, now, run_tag)
    try:
        version = merge_staged(warehouse, warehouse.spark.table(name), now, touch_updated, broadcast_limit)
    finally:
        warehouse.drop_staging(name)
    return LoadResult(warehouse.books(), version, path)


@dataclass
class ReplayResult:
    books: DataFrame
    versions: dict[int, str] = field(default_factory=dict)
    rejected: dict[int, str] = field(default_factory=dict)


def partition_by_run(spark: SparkSession, batches: DataFrame, path: str) -> DataFrame:
    """Copy the staged batches once, partitioned by run, so each run's load prunes to its own files."""
    if not is_complete(spark, path):
        batches.write.mode("overwrite").partitionBy("run_id").parquet(path)
    return spark.read.parquet(path)


def replay_batches(warehouse: Warehouse, batches: DataFrame, started: dict[int, object],
                   by_run_path: str, after_run: Callable[[int, str, bool], None] | None = None) -> ReplayResult:
    """Apply every staged batch to books one run at a time, in run order.

    Rejected batches change nothing and are reported with their violations;
    each accepted run writes a new books version that the next run reads.
    ``started`` maps run ids to their load times. After each run, ``after_run`` gets its
    id, the version of books reached and whether the run made it.
    """
    spark = warehouse.spark
    by_run = partition_by_run(spark, batches, by_run_path)
    result = ReplayResult(warehouse.books())
    current = warehouse.latest_complete("books")
    for run_id in sorted(started):
        batch = by_run.filter(F.col("run_id") == F.lit(run_id))
        try:
            loaded = load_batch(warehouse, batch, timestamp_literal(started[run_id]), f"run{run_id}")
            accepted = loaded.version != current
            current = loaded.version
        except BatchRejected as err:
            log.warning("run %s rejected: %s", run_id, err)
            result.rejected[run_id] = str(err)
            accepted = False
        result.versions[run_id] = current
        if after_run:
            after_run(run_id, current, accepted)
    result.books = warehouse.books()
    return result


def sums_at(warehouse: Warehouse, version: str) -> DataFrame:
    """The sums behind the stock report at a version of books, saved when they are first asked for.

    They follow from the newest earlier sums and the changes that loads saved since. Books
    are only read where there are none, as before the first load.
    """
    spark, changes, sums = warehouse.spark, [], None

    def saved(of: str) -> str:
        return f"{warehouse.root}/_report_sums/{of.rsplit('/', 1)[1]}"

    if is_complete(spark, saved(version)):
        return spark.read.parquet(saved(version))
    earlier = [v for _, v, complete in reversed(warehouse.versions("books")) if complete and v <= version]
    for v in [version, *earlier[1:], *([warehouse.seeds["books"]] if "books" in warehouse.seeds else [])]:
        if is_complete(spark, saved(v)):
            sums = spark.read.parquet(saved(v))
        elif not is_complete(spark, warehouse.changes_path(v)):
            sums = report_sums(warehouse.books_at(v))
        if sums is not None:
            break
        changes.append(warehouse.changes_path(v))
    if changes:
        sums = add_changes(sums, spark.read.parquet(*changes))
    sums.coalesce(1).write.mode("overwrite").parquet(saved(version))  # a few rows per load
    return spark.read.parquet(saved(version))


def reports_by_version(warehouse: Warehouse, versions: dict[int, str]) -> DataFrame:
    """The stock report over each listed books version, tagged with its run."""
    out = warehouse.spark.createDataFrame([], "run_id bigint, " + ddl_of(REPORT_SCHEMA))
    for run_id, version in sorted(versions.items()):
        report = report_from_sums(sums_at(warehouse, version))
        out = out.unionByName(report.select(F.lit(run_id).cast("bigint").alias("run_id"), "*"))
    return out


def materialize(warehouse: Warehouse, table: str, df: DataFrame, refresh: bool = False) -> DataFrame:
    """Store a query result only when no complete copy exists yet, unless ``refresh``.

    The decision is made by looking for a committed version on storage, not by
    asking the catalog, which forgets tables between sessions.
    """
    existing = warehouse.latest_complete(table)
    if existing and not refresh:
        warehouse.register(table, existing, ddl_of(df.schema))
        return warehouse.spark.table(warehouse.qualified(table))
    return warehouse.publish(table, df, ddl_of(df.schema))


def checkpoint_batch(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Save a batch to ``path`` (replacing an earlier save) and read it back with its declared schema."""
    schema = batch.schema
    batch.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


# Expected SQL (DuckDB dialect, tables registered as views) for the replay, in
# closed form: after a run, each code holds the row of the last accepted run
# that staged it (rows already in books otherwise), and a code that books did
# not hold gets the start of the first accepted run that staged it.


def _replay_ctes() -> str:
    from folio.operators.validate import BATCH_REJECTIONS_SQL, CONFORMED_BATCH_SQL

    return f"""
conformed AS ({CONFORMED_BATCH_SQL}),
decisions AS ({BATCH_REJECTIONS_SQL}),
accepted AS (SELECT c.* FROM conformed c JOIN decisions v ON v.run_id = c.run_id WHERE NOT v.rejected),
runs_list AS (SELECT DISTINCT run_id AS r FROM book_batches),
upto AS (SELECT rl.r, a.* FROM runs_list rl JOIN accepted a ON a.run_id <= rl.r),
last_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY r, upc ORDER BY run_id DESC) AS rn FROM upto)
    WHERE rn = 1),
first_runs AS (SELECT r, upc, min(run_id) AS first_run FROM upto GROUP BY r, upc),
books_r AS (SELECT rl.r, k.* FROM runs_list rl CROSS JOIN books k),
state AS (
    SELECT coalesce(k.r, l.r) AS r, coalesce(k.upc, l.upc) AS upc,
           {', '.join(f"CASE WHEN l.upc IS NOT NULL THEN l.{c} ELSE k.{c} END AS {c}" for c in
                      ['item_type', 'category', 'rate', 'price', 'price_excl_tax', 'price_incl_tax', 'tax', 'stock', 'reviews'])},
           CASE WHEN k.upc IS NOT NULL THEN k.created ELSE s.started_at END AS created,
           CASE WHEN k.upc IS NOT NULL THEN k.updated ELSE s.started_at END AS updated
    FROM books_r k
    FULL OUTER JOIN last_rows l ON k.r = l.r AND k.upc = l.upc
    LEFT JOIN first_runs f ON f.r = l.r AND f.upc = l.upc
    LEFT JOIN crawl_runs s ON s.run_id = f.first_run)
"""


REPLAY_BATCHES_SQL = f"""
WITH {_replay_ctes()}
SELECT upc, item_type, category, rate, price, price_excl_tax, price_incl_tax, tax, stock, reviews, created, updated
FROM state WHERE r = (SELECT max(r) FROM runs_list)
"""

STOCK_REPORT_BY_RUN_SQL = f"""
WITH {_replay_ctes()},
q1 AS (SELECT r, rate, avg(CAST(price AS DOUBLE)) AS avg_price FROM state GROUP BY r, rate),
q2 AS (SELECT rl.r, CAST(count(s.upc) AS BIGINT) AS qnt_books, max(s.created) AS stock_date
       FROM runs_list rl LEFT JOIN state s ON s.r = rl.r AND s.stock <= 2 GROUP BY rl.r)
SELECT CAST(q1.r AS BIGINT) AS run_id, q1.rate, q1.avg_price, q2.qnt_books, q2.stock_date
FROM q1 JOIN q2 ON q1.r = q2.r
"""
