"""Crawling live shop sites, from their listings to product pages, and loading what they sell into books.

Requests have side effects and Spark may repeat work, so every fetched page is saved
before anything reads it. All sites are crawled together: the number of steps depends
on the longest listing, not on how many sites there are.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators.report import stock_report
from folio.operators.validate import conform, violations
from folio.plans import crawl, load
from folio.plans.extract import records_and_reasons
from folio.schema import RECORD_FIELDS
from folio.sources.http import fetch_pages
from folio.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Fetching:
    """How pages are requested: ``parallelism`` at once (by default one per task slot), at ``address`` if not at their own URL."""

    parallelism: int | None = None
    timeout: float = 30.0
    allow_file: bool = False
    address: Callable[[Column], Column] | None = None

    def save(self, urls: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
        """Fetch every url, and read the answers back from ``path``."""
        if self.address:
            urls = urls.withColumn("address", self.address(F.col("url")))
        slots = self.parallelism or urls.sparkSession.sparkContext.defaultParallelism
        fetch_pages(urls, slots, self.timeout, self.allow_file, keep).write.parquet(path)
        return urls.sparkSession.read.parquet(path)


def crawl_listings(sites: DataFrame, save_to: str, fetching: Fetching = Fetching(), wave: int = 16) -> tuple[DataFrame, DataFrame]:
    """Read ``page-1.html``, ``page-2.html`` and so on of every site (site_id, base_url) up to the first that fails.

    Returns the pages before it (site_id, page_no, url, html, stop_page) and a report with
    one row per site (site_id, stop_page, stop_error), which is saved as ``stops``. Each wave asks every site that has
    not failed yet for its next ``wave`` pages.
    """
    spark, number = sites.sparkSession, 0
    going = sites.select("site_id", "base_url")
    while not going.isEmpty() or not number:
        numbers = F.sequence(*(F.lit(n).cast("bigint") for n in (number * wave + 1, number * wave + wave)))
        urls = going.select("site_id", "base_url", F.explode(numbers).alias("page_no"))
        urls = urls.withColumn("url", F.concat("base_url", F.lit("page-"), F.col("page_no").cast("string"), F.lit(".html")))
        answers = fetching.save(urls, f"{save_to}/wave={number}", ["site_id", "base_url", "page_no"])
        going = answers.groupBy("site_id", "base_url").agg(F.count_if(F.col("html").isNull()).alias("failed")).where("failed = 0")
        number += 1
    fetched = spark.read.parquet(*[f"{save_to}/wave={n}" for n in range(number)])
    stops = fetched.where("html IS NULL").groupBy("site_id").agg(
        F.min("page_no").alias("stop_page"), F.min_by("error", "page_no").alias("stop_error")
    )
    stops.write.parquet(f"{save_to}/stops")
    stops = spark.read.parquet(f"{save_to}/stops")
    log.info("where each listing stopped is in %s/stops", save_to)
    pages = fetched.join(stops, "site_id").where("page_no < stop_page").select("site_id", "page_no", "url", "html", "stop_page")
    return pages, stops


def scrape_sites(sites: DataFrame, save_to: str, fetching: Fetching = Fetching()) -> tuple[DataFrame, DataFrame]:
    """One row per product tile of the sites' listings, with its ten fields, reasons and outcome, and the report of stops.

    outcome is ``quarantine`` for links that failed and for bad pages, which have reasons,
    and ``records`` for the rest. A URL that several tiles link to is requested once.
    """
    pages, stops = crawl_listings(sites, f"{save_to}/listings", fetching)
    links = crawl.product_urls(crawl.tile_hrefs(pages, ["site_id", "page_no"]), sites)
    products = fetching.save(links.select("url").distinct(), f"{save_to}/products")
    extracted = records_and_reasons(products.where("html IS NOT NULL"), keep=["url"])
    reasons = F.coalesce("reasons", F.array(F.lit("fetch"))).alias("reasons")
    marked = links.join(extracted, "url", "left").select("site_id", "page_no", "pos", "url", *RECORD_FIELDS, reasons)
    crawl.save_marked(marked, f"{save_to}/extracted")
    return crawl.read_marked(sites.sparkSession, f"{save_to}/extracted", marked.schema), stops


def compare_prices(records: DataFrame, books: DataFrame) -> DataFrame:
    """One row per upc that any site sells: how many do, the lowest and highest price, who has the lowest, and the price in books.

    Of several offers at the lowest price, that with the smallest site_id and url is named.
    """
    offer = F.struct("price", "site_id", "url")
    per_site = records.groupBy("upc", "site_id").agg(F.min(offer).alias("low"), F.max("price").alias("high"))
    offers = per_site.groupBy("upc").agg(F.count(F.lit(1)).alias("shops"), F.min("low").alias("low"), F.max("high").alias("high_price"))
    known = books.select("upc", F.col("price").alias("known_price"))
    return offers.join(known, "upc", "left").select(
        "upc", "shops", F.col("low.price").alias("low_price"), "high_price", "low.site_id", "low.url", "known_price")


def load_sites(warehouse: Warehouse, records: DataFrame, now: Column, save_to: str) -> DataFrame:
    """Upsert each site's records into books as one batch, all or nothing; returns the violations of rejected sites.

    The result is that of loading the sites one after another by site_id. As all share one
    load time, that is a single merge of the last accepted record of each code.
    """
    spark = warehouse.spark
    violations(records, ["site_id"]).write.parquet(f"{save_to}/violations")
    rejected = spark.read.parquet(f"{save_to}/violations")
    accepted = conform(records).join(rejected.select("site_id").distinct(), "site_id", "left_anti")
    last = accepted.groupBy("upc").agg(F.max_by(F.struct(*RECORD_FIELDS), "site_id").alias("last")).select("last.*")
    last.write.parquet(f"{save_to}/accepted")
    load.merge_staged(warehouse, spark.read.parquet(f"{save_to}/accepted"), now)
    return rejected


@dataclass
class LiveRefresh:
    books: DataFrame
    stops: DataFrame
    quarantine: DataFrame
    rejected: DataFrame


def refresh_live(warehouse: Warehouse, sites: DataFrame, now: Column, save_to: str, fetching: Fetching = Fetching()) -> LiveRefresh:
    """Crawl the sites and load what they sell; the stock report is stored if there is none yet.

    Returns the new books table, where each listing stopped, the quarantined links with
    reasons, and all violations of the sites that were rejected.
    """
    scraped, stops = scrape_sites(sites, save_to, fetching)
    rejected = load_sites(warehouse, scraped.where("outcome = 'records'"), now, save_to)
    for row in rejected.groupBy("site_id").count().orderBy("site_id").take(20):
        log.warning("site %s rejected with %s violations; all are in %s/violations", row["site_id"], row["count"], save_to)
    books = warehouse.books()
    load.materialize(warehouse, "results", stock_report(books))
    return LiveRefresh(books, stops, scraped.where("outcome = 'quarantine'"), rejected)
