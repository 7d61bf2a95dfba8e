"""Ready-to-run jobs over a folder of catalogue tables.

Each job takes a session and the folder holding the Parquet tables
(``books.parquet``, ``book_batches.parquet``, ``crawl_runs.parquet``,
``sites.parquet``, ``catalog_pages.parquet``, ``product_pages.parquet``) and
returns a DataFrame. Jobs that write (loads, checkpoints, reports) write only
below the session's checkpoint folder, into a folder fresh to the call; the
input folder is only ever read.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions import html as html_fn
from folio.functions import product as product_fn
from folio.operators import merge, report, validate
from folio.plans import crawl, extract, live, load
from folio.schema import BOOKS_COLUMNS, RECORD_FIELDS
from folio.session import fresh_dir, lasting_dir
from folio.sources.tables import read_table, run_started_at, spread, table_path
from folio.sources.warehouse import Warehouse

# The run a single-batch job loads when none is named: the first run after the
# books table's stored state.
DEFAULT_RUN = 1


def _books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "books").select(*BOOKS_COLUMNS)


def _run_batch(spark: SparkSession, root: str, run: int) -> DataFrame:
    return read_table(spark, root, "book_batches").filter(F.col("run_id") == F.lit(run))


def _warehouse(spark: SparkSession, root: str, purpose: str, keep_changes: bool = False) -> Warehouse:
    """A warehouse fresh to this call whose books start as the folder's books table."""
    return Warehouse(spark, fresh_dir(spark, purpose), seeds={"books": table_path(root, "books")}, keep_changes=keep_changes)


def lasting_warehouse(spark: SparkSession, root: str, purpose: str) -> Warehouse:
    """The warehouse that all calls for one purpose share while the folder's books table stays the same."""
    seed = table_path(root, "books")
    return Warehouse(spark, lasting_dir(spark, purpose, seed), seeds={"books": seed})


def _now(spark: SparkSession, root: str, run: int):
    return load.timestamp_literal(run_started_at(spark, root, run))


# -- books table reads ------------------------------------------------------------


def scan_books(spark: SparkSession, root: str) -> DataFrame:
    """The whole books table: every row and column in table order."""
    return _books(spark, root)


def preview_books(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` books rows for a quick look."""
    return report.preview(_books(spark, root), n)


def ensure_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the namespace and books table if absent; the folder's books table, when present, is kept as is."""
    return _warehouse(spark, root, "ensure_tables").ensure_books()


# -- the report ----------------------------------------------------------------


def low_stock(spark: SparkSession, root: str, threshold: int = report.LOW_STOCK_THRESHOLD) -> DataFrame:
    return report.low_stock(_books(spark, root), threshold)


def avg_price_by_rate(spark: SparkSession, root: str) -> DataFrame:
    return report.avg_price_by_rate(_books(spark, root))


def low_stock_summary(spark: SparkSession, root: str, threshold: int = report.LOW_STOCK_THRESHOLD) -> DataFrame:
    return report.low_stock_summary(_books(spark, root), threshold)


def stock_report(spark: SparkSession, root: str, refresh: bool = False, warehouse: Warehouse | None = None) -> DataFrame:
    """The report over books, stored as the ``results`` table unless an earlier call stored it.

    With ``warehouse``, the report is over that warehouse's books and stored there.
    """
    wh = warehouse or lasting_warehouse(spark, root, "stock_report")
    return load.materialize(wh, "results", report.stock_report(wh.books()), refresh=refresh)


# -- batch checks -----------------------------------------------------------------


def conform_batch(spark: SparkSession, root: str) -> DataFrame:
    return validate.conform(read_table(spark, root, "book_batches"))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    return validate.key_violations(read_table(spark, root, "book_batches").select("run_id", "upc"))


def batch_rejections(spark: SparkSession, root: str) -> DataFrame:
    return validate.batch_rejections(read_table(spark, root, "book_batches"))


# -- merging one batch ----------------------------------------------------------------


def update_matched(spark: SparkSession, root: str, run: int = DEFAULT_RUN) -> DataFrame:
    batch = validate.conform(_run_batch(spark, root, run))
    validate.check_unique_keys(batch.filter(F.col("upc").isNotNull()), what=f"batch of run {run}")
    return merge.update_matched(_books(spark, root), batch.select(*RECORD_FIELDS))


def new_rows(spark: SparkSession, root: str, run: int = DEFAULT_RUN) -> DataFrame:
    batch = validate.conform(_run_batch(spark, root, run))
    return merge.new_rows(batch.select(*RECORD_FIELDS), _books(spark, root), _now(spark, root, run))


def upsert(spark: SparkSession, root: str, run: int = DEFAULT_RUN, touch_updated: bool = False) -> DataFrame:
    batch = validate.conform(_run_batch(spark, root, run))
    validate.check_unique_keys(batch, what=f"batch of run {run}")
    return merge.upsert(_books(spark, root), batch, _now(spark, root, run), touch_updated=touch_updated)


def upsert_touch_updated(spark: SparkSession, root: str, run: int = DEFAULT_RUN) -> DataFrame:
    return upsert(spark, root, run, touch_updated=True)


def upsert_counts(spark: SparkSession, root: str) -> DataFrame:
    return merge.upsert_counts(_books(spark, root), read_table(spark, root, "book_batches").select("run_id", "upc"))


# -- loads through the warehouse --------------------------------------------------------


def append_batch(spark: SparkSession, root: str, run: int = DEFAULT_RUN, warehouse: Warehouse | None = None) -> DataFrame:
    """Check run ``run``'s batch and append it to a fresh staging table; returns the staging table."""
    wh = warehouse or _warehouse(spark, root, "append_batch")
    name, _ = load.append_batch(wh, _run_batch(spark, root, run), _now(spark, root, run), f"run{run}")
    return spark.table(name)


def load_batch(spark: SparkSession, root: str, run: int = DEFAULT_RUN, warehouse: Warehouse | None = None) -> DataFrame:
    """Validate run ``run``'s batch all or nothing and upsert it; returns the new books table.

    Loads into the same ``warehouse`` build on each other; without one, each call starts from the folder's books.
    """
    wh = warehouse or _warehouse(spark, root, "load_batch")
    return load.load_batch(wh, _run_batch(spark, root, run), _now(spark, root, run), f"run{run}").books


def _started(spark: SparkSession, root: str) -> dict[int, object]:
    """Load time of every run that staged a batch (one row per run)."""
    runs = read_table(spark, root, "book_batches").select("run_id").distinct()
    rows = read_table(spark, root, "crawl_runs").join(runs, "run_id", "left_semi").select("run_id", "started_at").collect()
    return {int(r["run_id"]): r["started_at"] for r in rows}


def replay_batches(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Apply every staged batch in run order, skipping rejected ones; returns books after the last run."""
    wh = warehouse or _warehouse(spark, root, "replay_batches")
    by_run = fresh_dir(spark, "batches-by-run")
    return load.replay_batches(wh, read_table(spark, root, "book_batches"), _started(spark, root), by_run).books


def stock_report_by_run(spark: SparkSession, root: str) -> DataFrame:
    """The stock report as it stood after each run's batch was applied."""
    wh = _warehouse(spark, root, "stock_report_by_run", keep_changes=True)
    by_run = f"{wh.root}/_batches_by_run"
    result = load.replay_batches(wh, read_table(spark, root, "book_batches"), _started(spark, root), by_run)
    return load.reports_by_version(wh, result.versions)


def catch_up_loads(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load every run that the lasting books table lacks, from staged batches or archived pages; returns the log of loads."""
    from folio.plans.catch_up import catch_up

    wh = warehouse or lasting_warehouse(spark, root, "catch_up_loads")
    crawled = {row.run_id for row in read_table(spark, root, "catalog_pages").select("run_id").distinct().collect()}
    return catch_up(wh, read_table(spark, root, "book_batches"), _all_started(spark, root), fresh_dir(spark, "batches-by-run"),
                    crawled, lambda run: scrape_products(spark, root, run))


def retract_run(spark: SparkSession, root: str, run: int = 12, warehouse: Warehouse | None = None) -> DataFrame:
    """Bring the lasting books table up to date, then take one run back out of it; returns the corrected books."""
    import logging

    from folio.plans.catch_up import catch_up
    from folio.plans.retract import retract_run as retract

    wh = warehouse or lasting_warehouse(spark, root, "retract_run")
    batches, started = read_table(spark, root, "book_batches"), _all_started(spark, root)
    catch_up(wh, batches, started, fresh_dir(spark, "batches-by-run"))
    done = retract(wh, batches, started, run)
    logging.getLogger(__name__).info("run %s retracted: %s books removed, %s changed", run, done.removed, done.changed)
    return done.books


def mirror_books(spark: SparkSession, root: str, url: str | None = None, table: str = "BOOKS") -> DataFrame:
    """Load every staged batch into books and pass each load's changes on to a database copy; returns what each run sent.

    Without ``url`` the copy is in a database in memory that only this process sees.
    """
    from folio.operators.changes import change_counts
    from folio.sources.mirror import BooksMirror

    wh = _warehouse(spark, root, "mirror_books", keep_changes=True)
    copy, sent = BooksMirror(wh, url or _embedded_url("books_copy"), table), []
    copy.catch_up()

    def send(run: int, version: str, accepted: bool) -> None:
        copy.catch_up()
        inserted, updated, _ = change_counts(spark.read.parquet(wh.changes_path(version))) if accepted else (0, 0, 0)
        sent.append((run, inserted, updated, copy.rows()))

    load.replay_batches(wh, read_table(spark, root, "book_batches"), _started(spark, root), fresh_dir(spark, "batches-by-run"), after_run=send)
    return spark.createDataFrame(sent, "run_id long, inserted long, updated long, copy_rows long")  # one row per run


def books_changes_stream(spark: SparkSession, root: str, after: int = 0) -> DataFrame:
    """Load every staged batch into books and follow the changes as a stream, from version ``after`` on.

    Returns a row per change: the version of books that it made, the upc, what happened to
    the book, and its price and stock before and after.
    """
    from folio.streaming.books import save_changes

    wh = _warehouse(spark, root, "books_changes_stream", keep_changes=True)
    load.replay_batches(wh, read_table(spark, root, "book_batches"), _started(spark, root), fresh_dir(spark, "batches-by-run"))
    changes = save_changes(wh, fresh_dir(spark, "book-changes"), fresh_dir(spark, "book-changes-checkpoint"), after)
    kind = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return changes.select("version", "upc", kind.alias("change"), *(
        F.col(f"{side}.{name}").alias(f"{name}_{side}") for name in ("price", "stock") for side in ("before", "after")))


def book_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state each book passed through, with the runs that began and ended it."""
    from folio.operators import history

    return history.book_history(_books(spark, root), read_table(spark, root, "book_batches"))


# How far the saved report lags behind the books loaded since.
REPORT_LAG_SQL = """
WITH low AS (SELECT count(*) AS books FROM IDENTIFIER(:books) WHERE stock <= 2),
latest AS (SELECT rate, avg(CAST(price AS DOUBLE)) AS price, first(low.books) AS low FROM IDENTIFIER(:books), low GROUP BY rate)
SELECT coalesce(saved.rate, latest.rate) AS rate, saved.avg_price AS saved_price, saved.qnt_books AS saved_low,
       latest.price AS current_price, latest.low AS current_low
FROM IDENTIFIER(:report) AS saved FULL JOIN latest ON saved.rate <=> latest.rate
"""


def warehouse_query(spark: SparkSession, root: str, sql: str = REPORT_LAG_SQL, warehouse: Warehouse | None = None) -> DataFrame:
    """Run SQL over the published books and the report saved after the first load.

    The statement names the two tables as ``IDENTIFIER(:books)`` and ``IDENTIFIER(:report)``.
    """
    from folio.plans.catch_up import catch_up

    wh = warehouse or lasting_warehouse(spark, root, "warehouse_query")

    def save_report(run: int) -> None:
        if not wh.latest_complete("report"):
            load.materialize(wh, "report", report.stock_report(wh.books()))

    catch_up(wh, read_table(spark, root, "book_batches"), _all_started(spark, root), fresh_dir(spark, "batches-by-run"), after_run=save_report)
    wh.books()
    load.materialize(wh, "report", report.stock_report(wh.books()))
    return spark.sql(sql, args={name: wh.qualified(name) for name in ("books", "report")})


def books_bucketed(spark: SparkSession, root: str, buckets: int = 16) -> DataFrame:
    """Store books in buckets by code and load every staged batch into them; returns the stored table."""
    from folio.sources.bucketed import BucketedBooks

    stored = BucketedBooks(_warehouse(spark, root, "books_bucketed"), buckets)
    stored.store(_books(spark, root))
    by_run = load.partition_by_run(spark, read_table(spark, root, "book_batches"), fresh_dir(spark, "batches-by-run"))
    for run, started_at in sorted(_started(spark, root).items()):
        stored.load(by_run.where(F.col("run_id") == F.lit(run)), load.timestamp_literal(started_at), f"batch of run {run}")
    return stored.table()


def checkpoint_batch(spark: SparkSession, root: str) -> DataFrame:
    """Save the staged batches and read them back, as the hand-off between extraction and load."""
    path = fresh_dir(spark, "checkpoint_batch")
    return load.checkpoint_batch(spark, read_table(spark, root, "book_batches"), path)


# -- pages: clean-up and selection ----------------------------------------------------

def _pages_with_kind(spark: SparkSession, root: str) -> DataFrame:
    listing = read_table(spark, root, "catalog_pages").select(F.lit("listing").alias("kind"), "fetch_id", "html")
    product = read_table(spark, root, "product_pages").select(F.lit("product").alias("kind"), "fetch_id", "html")
    return listing.unionByName(product).filter(F.col("html").isNotNull())


def normalize_html(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched page in one markup form."""
    return _pages_with_kind(spark, root).select("kind", "fetch_id", html_fn.normalize_html(F.col("html")).alias("html"))


def strip_scripts_comments(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched page without comments and script blocks."""
    return _pages_with_kind(spark, root).select(
        "kind", "fetch_id", html_fn.strip_scripts_comments(F.col("html")).alias("html")
    )


def select_elements(spark: SparkSession, root: str, tag: str = "li", css_class: str | None = None, whole: bool = False) -> DataFrame:
    """Elements by tag and class in the raw ``pages`` table, one row per opening tag; ``whole`` ones reach to their own closing tag."""
    pages = read_table(spark, root, "pages").select("page_id", "html")
    return pages.select("page_id", F.posexplode(html_fn.select_elements(F.col("html"), tag, css_class, whole)).alias("pos", "element"))


def _product_pages(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "product_pages"))


def _page_parts(spark: SparkSession, root: str) -> DataFrame:
    pages = _product_pages(spark, root).filter(F.col("html").isNotNull())
    cleaned = pages.select("fetch_id", html_fn.clean_html(F.col("html")).alias("page"))
    return product_fn.page_parts(cleaned, "page", ["fetch_id"])


def table_cells(spark: SparkSession, root: str) -> DataFrame:
    return _page_parts(spark, root).select("fetch_id", "cells")


def product_table_fields(spark: SparkSession, root: str) -> DataFrame:
    fields = product_fn.table_fields(F.col("cells"))
    return _page_parts(spark, root).select("fetch_id", *fields, product_fn.bad_cells(fields).alias("bad_cells"))


def category_slug(spark: SparkSession, root: str) -> DataFrame:
    return _page_parts(spark, root).select("fetch_id", "category")


def star_rating(spark: SparkSession, root: str) -> DataFrame:
    return _page_parts(spark, root).select("fetch_id", "word", "rate")


def display_price(spark: SparkSession, root: str) -> DataFrame:
    return _page_parts(spark, root).select("fetch_id", "price")


def save_extraction(spark: SparkSession, root: str) -> str:
    """Extract every product fetch once; writes the records (outcome=records) and, beside them, the bad pages (outcome=quarantine)."""
    import logging

    folder = fresh_dir(spark, "extract_products")
    crawl.save_marked(extract.records_and_reasons(_product_pages(spark, root)), folder)
    logging.getLogger(__name__).info("extracted records and bad pages with their reasons are in %s", folder)
    return folder


def _extracted(spark: SparkSession, root: str, folder: str | None, outcome: str) -> DataFrame:
    return crawl.read_marked(spark, folder or save_extraction(spark, root), extract.MARKED_SCHEMA).where(F.col("outcome") == outcome)


def extract_products(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Records of every product fetch that extracts cleanly, from ``folder`` if they were saved before."""
    return extract.good_records(_extracted(spark, root, folder, "records"))


def extract_products_quarantine(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every product fetch that cannot yield a record, with the fields that failed."""
    return extract.quarantine(_extracted(spark, root, folder, "quarantine"))


# -- the crawl ----------------------------------------------------------------------


def _crawl_inputs(spark: SparkSession, root: str, run: int | None = None):
    runs = read_table(spark, root, "crawl_runs")
    listing = read_table(spark, root, "catalog_pages")
    product = read_table(spark, root, "product_pages")
    if run is not None:
        listing = listing.filter(F.col("run_id") == F.lit(run))
        product = product.filter(F.col("run_id") == F.lit(run))
    return runs, spread(listing), spread(product), read_table(spark, root, "sites")


def page_urls(spark: SparkSession, root: str, first: int = 1, last: int | None = None) -> DataFrame:
    return crawl.page_urls(read_table(spark, root, "sites"), read_table(spark, root, "catalog_pages"), first, last)


def crawl_listing(spark: SparkSession, root: str) -> DataFrame:
    return crawl.crawl_listing(read_table(spark, root, "crawl_runs"), read_table(spark, root, "catalog_pages"))


def crawl_stop_report(spark: SparkSession, root: str) -> DataFrame:
    runs, listing, _, _ = _crawl_inputs(spark, root)
    return crawl.crawl_stop_report(runs, listing)


def listing_tiles(spark: SparkSession, root: str) -> DataFrame:
    listing = spread(read_table(spark, root, "catalog_pages"))
    return crawl.tiles(listing, ["fetch_id", "run_id", "site_id", "page_no"])


def tile_links(spark: SparkSession, root: str) -> DataFrame:
    listing = spread(read_table(spark, root, "catalog_pages"))
    links = crawl.product_urls(crawl.tile_hrefs(listing, ["fetch_id", "run_id", "site_id", "page_no"]), read_table(spark, root, "sites"))
    return links.select("fetch_id", "run_id", "site_id", "page_no", "pos", "url")


def fetch_pages(spark: SparkSession, root: str) -> DataFrame:
    """The saved page for every (run, url) requested, written out before anything reads it."""
    served = crawl.latest_fetches(read_table(spark, root, "product_pages"))
    path = fresh_dir(spark, "fetch_pages")
    return load.checkpoint_batch(spark, served, path)


def duplicate_links(spark: SparkSession, root: str) -> DataFrame:
    runs, listing, _, sites = _crawl_inputs(spark, root)
    return crawl.duplicate_links(runs, listing, sites)


def refetch_queue(spark: SparkSession, root: str) -> DataFrame:
    runs, listing, product, sites = _crawl_inputs(spark, root)
    return crawl.refetch_queue(runs, listing, product, sites)


def fetch_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return crawl.fetch_error_summary(read_table(spark, root, "catalog_pages"), read_table(spark, root, "product_pages"))


def scrape_products(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """One record per kept link whose latest good page extracts cleanly; saved for the load step."""
    runs, listing, product, sites = _crawl_inputs(spark, root, run)
    marked = crawl.scrape_marked(runs, listing, product, sites)
    folder = fresh_dir(spark, "scrape_products")
    crawl.save_marked(marked, folder)
    saved = crawl.read_marked(spark, folder, marked.schema).filter(F.col("outcome") == "records")
    return saved.select(*[F.col(f.name).cast(f.dataType) for f in marked.schema.fields if f.name != "reasons"])


def stale_books(spark: SparkSession, root: str) -> DataFrame:
    """Books whose code no staged batch and no extracted product page mentions."""
    batch_keys = read_table(spark, root, "book_batches").select("upc")
    page_keys = extract_products(spark, root).select("upc")
    mentioned = batch_keys.unionByName(page_keys).filter(F.col("upc").isNotNull())
    return _books(spark, root).join(mentioned, "upc", "left_anti").select("upc", "category", "created")


def recrawl_plan(spark: SparkSession, root: str, requests: int = 200, at: datetime.datetime = datetime.datetime(2025, 4, 28)) -> DataFrame:
    """The product pages to fetch next with a fixed number of requests, most likely price changes first."""
    from folio.plans import recrawl

    columns = ["run_id", "site_id", "url", "price"]
    sightings = read_table(spark, root, "book_batches").select(*columns).unionByName(extract_products(spark, root).select(*columns))
    return recrawl.recrawl_plan(sightings, read_table(spark, root, "crawl_runs"), load.timestamp_literal(at), requests)


def match_editions(spark: SparkSession, root: str) -> DataFrame:
    """Which offers in the suppliers' price lists are the same book."""
    from folio.operators import editions

    return editions.match_editions(read_table(spark, root, "price_lists"))


def onboard_shops(spark: SparkSession, root: str) -> DataFrame:
    """Learn from a few hand-read pages how new shops state a product's facts; returns the facts of all their other pages."""
    import logging

    from folio.plans import shops

    folder = fresh_dir(spark, "onboard_shops")
    done = shops.onboard_shops(read_table(spark, root, "shop_pages"), read_table(spark, root, "shop_examples"), folder)
    logging.getLogger(__name__).info("rules and how well they read held-back examples are in %s", folder)
    return done.facts


# -- the crawl-and-load cycle ---------------------------------------------------------

# The run a crawl-and-load job processes when none is named: the first run that kept its pages.
DEFAULT_CRAWL_RUN = 14

# The run whose earlier attempt stopped partway.
DEFAULT_RESTART_RUN = 16


def refresh_catalog(spark: SparkSession, root: str, run: int = DEFAULT_CRAWL_RUN,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Crawl, extract, validate and upsert one run; returns the new books table."""
    from folio.plans import refresh

    wh = warehouse or _warehouse(spark, root, "refresh_catalog")
    runs, listing, product, sites = _crawl_inputs(spark, root)
    return refresh.refresh_catalog(wh, runs, sites, listing, product, run, _now(spark, root, run)).books


def refresh_restart(spark: SparkSession, root: str, run: int = DEFAULT_RESTART_RUN,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Resume a run whose earlier attempt stopped; the result equals one uninterrupted run.

    The stopped attempt is recognised from the run table (started, never
    finished) and from the warehouse's attempt folders, where its batch is reused
    if it was saved completely.
    """
    import logging

    from folio.plans import refresh

    wh = warehouse or lasting_warehouse(spark, root, f"refresh_restart/run={run}")
    runs, listing, product, sites = _crawl_inputs(spark, root)
    stopped = refresh.run_was_stopped(runs, run)
    prior = refresh.stopped_attempt(wh, run)
    logging.getLogger(__name__).info(
        "run %s: %s in the run table; %s", run, "stopped" if stopped else "not marked stopped",
        f"resuming attempt {prior.path}" if prior else "no saved attempt, starting from the current books",
    )
    return refresh.refresh_catalog(wh, runs, sites, listing, product, run, _now(spark, root, run)).books


def refresh_live(spark: SparkSession, root: str, now: datetime.datetime | None = None, fetching: live.Fetching = live.Fetching(),
                 warehouse: Warehouse | None = None) -> live.LiveRefresh:
    """Crawl the sites listed in ``live_sites`` and load what they sell into books, with ``now`` (UTC) as their load time.

    Beside the new books, the result has where each listing stopped, the quarantined links and
    the violations of rejected sites; all of them are saved in a folder that is logged.
    """
    import logging

    wh = warehouse or lasting_warehouse(spark, root, "refresh_live")
    folder = fresh_dir(spark, "refresh_live")
    logging.getLogger(__name__).info("fetched pages and reports of the live crawl are in %s", folder)
    moment = now or datetime.datetime.now(datetime.timezone.utc)
    return live.refresh_live(wh, read_table(spark, root, "live_sites"), load.timestamp_literal(moment), folder, fetching)


# -- approximate answers ------------------------------------------------------------


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from folio.operators import approx

    return approx.approx_price_quantiles(read_table(spark, root, "book_batches"))


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    from folio.operators import approx

    return approx.approx_distinct_products(read_table(spark, root, "book_batches"))


def approx_top_categories(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    from folio.operators import approx

    return approx.approx_top_categories(read_table(spark, root, "book_batches"), share)


def approx_stock_report(spark: SparkSession, root: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    from folio.operators import approx

    return approx.approx_stock_report(_books(spark, root), fraction, seed)


# -- SQL, pandas functions and databases ------------------------------------------------

# An ad-hoc question a notebook user would ask: price and stock of well-rated books per category.
ADHOC_SQL = """
SELECT category, count(*) AS books, avg(price) AS avg_price, sum(stock) AS copies
FROM books
WHERE rate >= :min_rate
GROUP BY category
"""


def adhoc_query(spark: SparkSession, root: str, sql: str = ADHOC_SQL, args: dict | None = None) -> DataFrame:
    """Run SQL over the folder's tables, registered under their names."""
    from folio.plans import sql as sql_plan

    sql_plan.register_tables(spark, root)
    return sql_plan.adhoc_query(spark, sql, {"min_rate": 4} if args is None and sql is ADHOC_SQL else args)


def run_sql_file(spark: SparkSession, root: str) -> DataFrame:
    """Run the packaged SQL file that saves each category's stock as a table; returns what it saved."""
    import uuid
    from importlib.resources import files

    from folio.plans import sql as sql_plan

    _books(spark, root).createOrReplaceTempView("books")
    database = f"folio_sql_{uuid.uuid4().hex[:12]}"
    folder = fresh_dir(spark, "run_sql_file")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    statement = files("folio.plans").joinpath("category_stock.sql").read_text(encoding="utf-8")
    sql_plan.run_statement(spark, statement, {"target": f"{database}.category_stock", "books": "books"})
    return spark.table(f"{database}.category_stock")


def map_batches(spark: SparkSession, root: str, parts: int | None = None) -> DataFrame:
    """Parse the staged money texts with pandas, part by part, as an example of a caller's frame function."""
    import pandas as pd

    from folio.operators.batches import map_batches as run

    def parse(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[["run_id", "url", "upc"]].copy()
        for c in ("price_excl_tax", "price_incl_tax", "tax"):
            out[c] = pd.to_numeric(pdf[c].str.strip(), errors="coerce")
        return out

    schema = "run_id long, url string, upc string, price_excl_tax double, price_incl_tax double, tax double"
    return run(read_table(spark, root, "book_batches"), parse, schema, parts=parts)


def _embedded_url(name: str) -> str:
    import uuid

    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:12]};create=true"


def books_jdbc_export(spark: SparkSession, root: str, url: str | None = None, table: str = "BOOKS",
                      parts: int | None = None) -> DataFrame:
    """Write books to a database table, replacing it, and return what the table then holds.

    It is read back in ``parts`` ranges of codes, by default one per task slot. Without
    ``url`` an in-memory database embedded in this process is used.
    """
    from folio.sources import jdbc
    from folio.sources.mirror import KEY_TYPE

    books, url = _books(spark, root), url or _embedded_url("books_export")
    jdbc.write_jdbc(books, url, table, column_types=KEY_TYPE)
    ranges = jdbc.key_ranges(books.select("upc"), parts or spark.sparkContext.defaultParallelism)
    return jdbc.read_jdbc(spark, url, table, ranges=ranges).select(*BOOKS_COLUMNS)


def books_jdbc_import(spark: SparkSession, root: str, url: str | None = None, table: str = "BOOKS",
                      parts: int = 4) -> DataFrame:
    """Fill a database table with books, then read it in ``parts`` ranges of codes whose limits come from the table itself."""
    from folio.sources import jdbc
    from folio.sources.mirror import KEY_TYPE

    url = url or _embedded_url("books_import")
    jdbc.write_jdbc(_books(spark, root), url, table, column_types=KEY_TYPE)
    ranges = jdbc.key_ranges(jdbc.read_jdbc(spark, url, table).select("upc"), parts)
    return jdbc.read_jdbc(spark, url, table, ranges=ranges).select(*BOOKS_COLUMNS)


# -- streams ---------------------------------------------------------------------------


def _page_stream(spark: SparkSession, root: str):
    from folio.schema import PAGE_SCHEMA
    from folio.streaming import pages as streams

    return streams.read_stream(spark, root, PAGE_SCHEMA, "product_pages")


def stream_extract(spark: SparkSession, root: str) -> DataFrame:
    """Product pages read as a stream; returns the records sink once every arrived page is processed."""
    from folio.streaming import pages as streams

    folder = fresh_dir(spark, "stream_extract")
    streams.stream_extract(_page_stream(spark, root), f"{folder}/sink", f"{folder}/checkpoint")
    return streams.extracted_records(spark, f"{folder}/sink")


def stream_latest_fetch(spark: SparkSession, root: str) -> DataFrame:
    """The best saved body per run and URL, kept as keyed stream state; returns the current state."""
    from folio.streaming import pages as streams

    folder = fresh_dir(spark, "stream_latest_fetch")
    streams.stream_latest_fetch(_page_stream(spark, root), f"{folder}/sink", f"{folder}/checkpoint")
    return streams.latest_fetch_state(spark, f"{folder}/sink", read_table(spark, root, "product_pages"))


def _all_started(spark: SparkSession, root: str) -> dict[int, object]:
    return {int(r["run_id"]): r["started_at"] for r in read_table(spark, root, "crawl_runs").select("run_id", "started_at").collect()}


def stream_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Upsert product records into books as pages stream in; returns books afterwards."""
    from folio.streaming import pages as streams

    wh = _warehouse(spark, root, "stream_refresh")
    streams.stream_refresh(_page_stream(spark, root), wh, _all_started(spark, root), f"{wh.root}/_checkpoint")
    return wh.books()


def stream_stock_report(spark: SparkSession, root: str) -> DataFrame:
    """Keep the stock report current while staged batches stream into books; returns the last report."""
    from folio.schema import BATCH_SCHEMA
    from folio.streaming import pages as streams

    wh = _warehouse(spark, root, "stream_stock_report")
    stream = streams.read_stream(spark, root, BATCH_SCHEMA, "book_batches")
    streams.stream_stock_report(stream, wh, _all_started(spark, root), f"{wh.root}/_checkpoint")
    return spark.table(wh.qualified("results"))


def category_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per run and category of the staged batches: products, mean price, copies and share of rows."""
    from folio.operators.trends import category_price_trend as trend

    return trend(read_table(spark, root, "book_batches").select("run_id", "category", "upc", "price", "stock"))
