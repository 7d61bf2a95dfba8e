"""The crawl as Spark jobs over the fetch log: listing prefix, tiles, links, latest fetches.

Pagination is sequential by definition: a site's listing is read page by page
until the first page that fails. Saved fetches of a whole wave are available at
once, so the prefix is computed set-wise instead of page by page: the stop page
of a sequence is the smallest page number that did not succeed, found as the
smallest of ``{1} ∪ {p + 1 : p succeeded}`` that is not itself a success. That
is an anti join and a grouped minimum, with no per-sequence window and no
sequence ever gathered into one task.

Choosing one fetch among repeats (earliest good listing fetch, latest good
product fetch) is a grouped ``min_by``/``max_by`` on narrow columns, which combines
map-side, so a page or URL fetched very many times never lands whole in one task.
Tiles, links and records are read from pages where they are scanned: only what was
read is shuffled, never a page. Jobs that return page bodies join them in by ``fetch_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions.html import clean_html
from folio.functions.product import ANCHOR, BARE_HREF, HREF, first_anchor_href, listing_tiles
from folio.plans.extract import records_and_reasons
from folio.schema import RECORD_FIELDS

SEQ = ["run_id", "site_id"]
SCRAPE_KEYS = ["run_id", "site_id", "page_no", "pos", "url"]


def _earliest() -> Column:
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def stop_pages(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Per (run, site) in the listing log: ``stop_page``, ``stop_error`` and whether ``max_pages`` cut it."""
    pairs = listing.select(*SEQ).distinct()
    ok = listing.filter(F.col("html").isNotNull()).select(*SEQ, "page_no").distinct()
    candidates = ok.select(*SEQ, (F.col("page_no") + 1).alias("page_no")).unionByName(
        pairs.select(*SEQ, F.lit(1).cast("bigint").alias("page_no"))
    )
    natural = candidates.join(ok, [*SEQ, "page_no"], "left_anti").groupBy(*SEQ).agg(
        F.min("page_no").alias("natural_stop")
    )
    cap = F.col("max_pages").cast("bigint") + 1
    stops = (
        natural.join(runs.select("run_id", "max_pages"), "run_id", "left")
        .select(
            *SEQ,
            F.when(cap.isNotNull() & (cap < F.col("natural_stop")), cap).otherwise(F.col("natural_stop")).alias("stop_page"),
            (cap.isNotNull() & (cap < F.col("natural_stop"))).alias("capped"),
        )
    )
    first_fetch = (
        listing.join(stops.select(*SEQ, F.col("stop_page").alias("page_no")), [*SEQ, "page_no"], "left_semi")
        .groupBy(*SEQ, "page_no")
        .agg(F.min_by("error", _earliest()).alias("first_error"))
        .withColumnRenamed("page_no", "stop_page")
    )
    return stops.join(first_fetch, [*SEQ, "stop_page"], "left").select(
        *SEQ, "stop_page", F.when(~F.col("capped"), F.col("first_error")).alias("stop_error"), "capped"
    )


def kept_listing_fetches(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """The earliest good fetch of every page before its sequence's stop page, without the page itself."""
    stops = stop_pages(runs, listing).select(*SEQ, "stop_page", "stop_error")
    good = listing.filter(F.col("html").isNotNull()).select(*SEQ, "page_no", "fetched_at", "fetch_id")
    return (
        good.join(stops, SEQ).filter(F.col("page_no") < F.col("stop_page"))
        .groupBy(*SEQ, "page_no")
        .agg(
            F.min_by("fetch_id", _earliest()).alias("fetch_id"),
            F.first("stop_page").alias("stop_page"),
            F.first("stop_error").alias("stop_error"),
        )
    )


def crawl_listing(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Listing pages before the first failed page, with the page and error that stopped the crawl."""
    kept = kept_listing_fetches(runs, listing)
    return listing.select("fetch_id", "url", "html").join(kept, "fetch_id").select(
        *SEQ, "page_no", "url", "html", "stop_page", "stop_error"
    )


def tiles(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per product tile of each page with html, with its 0-based position."""
    return pages.filter(F.col("html").isNotNull()).select(
        *keep, F.posexplode(listing_tiles(clean_html(F.col("html")))).alias("pos", "tile")
    )


def tile_hrefs(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per product tile of each page with html: its position and its first anchor's href, null if it has none."""
    return tiles(pages, keep).select(*keep, "pos", first_anchor_href(F.col("tile")).alias("href"))


def product_urls(hrefs: DataFrame, sites: DataFrame) -> DataFrame:
    """The rows of ``hrefs`` with url, the site's base URL followed by the href, unchanged.

    A tile without an anchor, or whose first anchor has no href, fails the job
    naming its page and position.
    """
    others = [c for c in hrefs.columns if c != "href"]
    failure = F.raise_error(F.concat(F.lit("tile without a link: "), F.to_json(F.struct(*others))))
    url = F.when(F.col("href").isNull(), failure).otherwise(F.concat("base_url", "href"))
    return hrefs.join(sites.select("site_id", "base_url"), "site_id").select(*others, url.alias("url"))


def listing_links(runs: DataFrame, listing: DataFrame, sites: DataFrame) -> DataFrame:
    """Links of the kept listing prefix: (run, site, page, fetch_id, pos, url), not de-duplicated; a tile without a link has no url."""
    kept = kept_listing_fetches(runs, listing).select("fetch_id", *SEQ, "page_no")
    hrefs = tile_hrefs(listing, ["fetch_id"]).join(kept, "fetch_id").join(sites.select("site_id", "base_url"), "site_id")
    return hrefs.select("fetch_id", *SEQ, "page_no", "pos", F.concat("base_url", "href").alias("url"))


def crawl_stop_report(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Per (run, site): pages and tiles kept, what stopped the crawl, and whether real content followed."""
    stops = stop_pages(runs, listing)
    counted = listing.filter(F.col("html").isNotNull()).select(
        "fetch_id", F.size(listing_tiles(clean_html(F.col("html")))).alias("tiles")
    )
    kept = kept_listing_fetches(runs, listing).select("fetch_id", *SEQ)
    tiles_kept = counted.join(kept, "fetch_id").groupBy(*SEQ).agg(F.sum("tiles").alias("tiles_kept"))
    per_pair = listing.groupBy(*SEQ).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max(F.when(F.col("html").isNotNull(), F.col("page_no"))).alias("last_good"),
    )
    return (
        stops.join(per_pair, SEQ).join(tiles_kept, SEQ, "left")
        .select(
            *SEQ,
            (F.col("stop_page") - 1).cast("bigint").alias("pages_kept"),
            F.coalesce(F.col("tiles_kept"), F.lit(0)).cast("bigint").alias("tiles_kept"),
            F.col("stop_page").cast("bigint").alias("stop_page"),
            "stop_error",
            F.coalesce(F.col("last_good") > F.col("stop_page"), F.lit(False)).alias("truncated"),
            F.col("fetches").cast("bigint").alias("fetches"),
        )
    )


def page_urls(sites: DataFrame, listing: DataFrame | None = None, first: int = 1, last: int | None = None) -> DataFrame:
    """Listing URLs numbered ``first..last`` per site by filling the site's ``%d`` template.

    Without ``last``, each site's largest fetched page number is used and sites
    without listing fetches get no rows.
    """
    if last is None:
        bounds = listing.groupBy("site_id").agg(F.max("page_no").alias("last"))
        base = sites.join(bounds, "site_id")
    else:
        base = sites.withColumn("last", F.lit(last).cast("bigint"))
    numbered = base.select(
        "site_id", "listing_template",
        F.explode(F.when(F.col("last") >= first, F.sequence(F.lit(first).cast("bigint"), F.col("last").cast("bigint")))
                  .otherwise(F.array().cast("array<bigint>"))).alias("page_no"),
    )
    return numbered.select(
        "site_id", "page_no", F.replace(F.col("listing_template"), F.lit("%d"), F.col("page_no").cast("string")).alias("url")
    )


def latest_fetches(product: DataFrame) -> DataFrame:
    """Per (run, url): the latest good fetch, else the latest failed one, and the number of attempts.

    The fetch is chosen on narrow columns; its page is joined in by ``fetch_id``.
    """
    rank = F.struct(F.col("html").isNotNull().alias("good"), "fetched_at", "fetch_id")
    chosen = (
        product.select("run_id", "url", rank.alias("rank"))
        .groupBy("run_id", "url").agg(F.max("rank").alias("best"), F.count(F.lit(1)).cast("bigint").alias("attempts"))
        .select("run_id", "url", F.col("best.fetch_id").alias("fetch_id"), "attempts")
    )
    return with_bodies(chosen, product)


def with_bodies(chosen: DataFrame, product: DataFrame) -> DataFrame:
    """Chosen fetches (run_id, url, fetch_id, attempts) with status, html and, where there is none, error."""
    bodies = product.select("fetch_id", "status", "html", F.when(F.col("html").isNull(), F.col("error")).alias("error"))
    return bodies.join(chosen, "fetch_id").select("run_id", "url", "fetch_id", "status", "html", "error", "attempts")


def latest_records(marked: DataFrame, keys: list[str]) -> DataFrame:
    """Of extracted fetches (with fetched_at and fetch_id), the fields and reasons of the latest for each of ``keys``."""
    fields = F.struct(*RECORD_FIELDS, "reasons")
    latest = marked.groupBy(*keys).agg(F.max_by(fields, F.struct("fetched_at", "fetch_id")).alias("latest"))
    return latest.select(*keys, "latest.*")


def scrape_marked(runs: DataFrame, listing: DataFrame, product: DataFrame, sites: DataFrame) -> DataFrame:
    """Every kept tile with its ten fields and ``reasons`` (``['fetch']`` when its link has no good fetch, ``['link']`` when it has none).

    Pages are extracted where they are scanned, each once however many tiles link
    to it. The latest record of each URL is then joined to the links.
    """
    links = listing_links(runs, listing, sites).select(*SEQ, "page_no", "pos", "url")
    good = product.filter(F.col("html").isNotNull())
    extracted = latest_records(records_and_reasons(good, keep=["run_id", "url", "fetched_at", "fetch_id"]), ["run_id", "url"])
    reasons = F.coalesce(F.col("reasons"), F.array(F.when(F.col("url").isNull(), "link").otherwise("fetch")))
    return links.join(extracted, ["run_id", "url"], "left").select(*SCRAPE_KEYS, *RECORD_FIELDS, reasons.alias("reasons"))


def scrape(runs: DataFrame, listing: DataFrame, product: DataFrame, sites: DataFrame):
    """Follow every kept link to its latest good product page and extract it.

    Returns (records, quarantine): one record per link whose page extracts
    cleanly; every other link with its reasons.
    """
    marked = scrape_marked(runs, listing, product, sites)
    return split_marked(marked)


def split_marked(marked: DataFrame):
    records = marked.filter(F.size("reasons") == 0).select(*SCRAPE_KEYS, *RECORD_FIELDS)
    bad = marked.filter(F.size("reasons") > 0).select(*SCRAPE_KEYS, "reasons")
    return records, bad


def save_marked(marked: DataFrame, path: str) -> None:
    """Write records and quarantine in one pass, as ``outcome=records`` and ``outcome=quarantine``."""
    outcome = F.when(F.size("reasons") == 0, F.lit("records")).otherwise(F.lit("quarantine"))
    marked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_marked(spark, path: str, schema: T.StructType) -> DataFrame:
    """What :func:`save_marked` wrote for rows of ``schema``; no rows if a crawl kept no links."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("outcome", T.StringType())])).parquet(path)


def duplicate_links(runs: DataFrame, listing: DataFrame, sites: DataFrame) -> DataFrame:
    """Links that occur on two or more tiles of one run and site's kept pages."""
    return (
        listing_links(runs, listing, sites).filter(F.col("url").isNotNull())
        .groupBy(*SEQ, "url")
        .agg(F.count(F.lit(1)).cast("bigint").alias("times"))
        .filter(F.col("times") > 1)
    )


def refetch_queue(runs: DataFrame, listing: DataFrame, product: DataFrame, sites: DataFrame) -> DataFrame:
    """Kept links with no good product fetch in their run, with attempts so far and the last error."""
    links = listing_links(runs, listing, sites).filter(F.col("url").isNotNull()).groupBy("run_id", "url").agg(F.min("site_id").alias("site_id"))
    rank = F.struct(F.col("fetched_at"), F.col("fetch_id"))
    stats = product.groupBy("run_id", "url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("html").isNotNull()).alias("any_good"),
        F.max_by("error", rank).alias("last_error"),
    )
    return (
        links.join(stats, ["run_id", "url"], "left")
        .filter(~F.coalesce(F.col("any_good"), F.lit(False)))
        .select("run_id", "site_id", "url", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                "last_error")
    )


def fetch_error_summary(listing: DataFrame, product: DataFrame) -> DataFrame:
    """Fetch counts per kind, run, site, status and error text."""
    def count(df: DataFrame, kind: str) -> DataFrame:
        return df.groupBy("run_id", "site_id", "status", "error").agg(
            F.count(F.lit(1)).alias("fetches"), F.count("html").alias("with_body")
        ).select(F.lit(kind).alias("kind"), "*")

    out = count(listing, "listing").unionByName(count(product, "product"))
    return out.select("kind", "run_id", "site_id", "status", "error",
                      F.col("fetches").cast("bigint").alias("fetches"), F.col("with_body").cast("bigint").alias("with_body"))


# Expected SQL (DuckDB dialect, tables registered as views) for the crawl jobs.
# The stop page is found by brute force: the smallest page number from 1 up to
# one past the last good page that has no good fetch.

FETCH_ERROR_SUMMARY_SQL = """
SELECT 'listing' AS kind, run_id, site_id, status, error,
       CAST(count(*) AS BIGINT) AS fetches, CAST(count(html) AS BIGINT) AS with_body
FROM catalog_pages GROUP BY run_id, site_id, status, error
UNION ALL
SELECT 'product' AS kind, run_id, site_id, status, error,
       CAST(count(*) AS BIGINT) AS fetches, CAST(count(html) AS BIGINT) AS with_body
FROM product_pages GROUP BY run_id, site_id, status, error
"""

FETCH_PAGES_SQL = """
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY run_id, url
                              ORDER BY (html IS NOT NULL) DESC, fetched_at DESC, fetch_id DESC) AS rn,
           count(*) OVER (PARTITION BY run_id, url) AS attempts
    FROM product_pages)
SELECT run_id, url, fetch_id, status, html, CASE WHEN html IS NULL THEN error END AS error,
       CAST(attempts AS BIGINT) AS attempts
FROM ranked WHERE rn = 1
"""

PAGE_URLS_SQL = """
WITH numbered AS (
    SELECT s.site_id, s.listing_template, unnest(generate_series(1, b.last)) AS page_no
    FROM sites s JOIN (SELECT site_id, max(page_no) AS last FROM catalog_pages GROUP BY site_id) b
         ON s.site_id = b.site_id)
SELECT site_id, CAST(page_no AS BIGINT) AS page_no,
       replace(listing_template, '%d', CAST(page_no AS VARCHAR)) AS url
FROM numbered
"""

_STOPS_SQL = """
ok AS (SELECT DISTINCT run_id, site_id, page_no FROM catalog_pages WHERE html IS NOT NULL),
pairs AS (
    SELECT p.run_id, p.site_id, coalesce(max(o.page_no), 0) + 1 AS top
    FROM (SELECT DISTINCT run_id, site_id FROM catalog_pages) p
    LEFT JOIN ok o ON o.run_id = p.run_id AND o.site_id = p.site_id
    GROUP BY p.run_id, p.site_id),
first_gap AS (
    SELECT run_id, site_id, min(n) AS natural_stop
    FROM (SELECT run_id, site_id, unnest(generate_series(1, top)) AS n FROM pairs) c
    WHERE NOT EXISTS (SELECT 1 FROM ok o WHERE o.run_id = c.run_id AND o.site_id = c.site_id AND o.page_no = c.n)
    GROUP BY run_id, site_id),
stops AS (
    SELECT n.run_id, n.site_id,
           CASE WHEN r.max_pages IS NOT NULL AND r.max_pages + 1 < n.natural_stop
                THEN r.max_pages + 1 ELSE n.natural_stop END AS stop_page,
           coalesce(r.max_pages + 1 < n.natural_stop, false) AS capped
    FROM first_gap n LEFT JOIN crawl_runs r ON r.run_id = n.run_id),
first_fetch AS (
    SELECT run_id, site_id, page_no, error,
           row_number() OVER (PARTITION BY run_id, site_id, page_no ORDER BY fetched_at, fetch_id) AS rn
    FROM catalog_pages),
stop_info AS (
    SELECT s.run_id, s.site_id, CAST(s.stop_page AS BIGINT) AS stop_page,
           CASE WHEN NOT s.capped THEN f.error END AS stop_error
    FROM stops s LEFT JOIN first_fetch f
         ON f.run_id = s.run_id AND f.site_id = s.site_id AND f.page_no = s.stop_page AND f.rn = 1),
kept AS (
    SELECT c.run_id, c.site_id, c.page_no, c.fetch_id, c.url, c.html, i.stop_page, i.stop_error,
           row_number() OVER (PARTITION BY c.run_id, c.site_id, c.page_no ORDER BY c.fetched_at, c.fetch_id) AS rn
    FROM catalog_pages c JOIN stop_info i ON c.run_id = i.run_id AND c.site_id = i.site_id
    WHERE c.html IS NOT NULL AND c.page_no < i.stop_page)
"""

CRAWL_LISTING_SQL = f"""
WITH {_STOPS_SQL}
SELECT run_id, site_id, page_no, url, html, stop_page, stop_error FROM kept WHERE rn = 1
"""


def _duck_clean(col: str) -> str:
    """The page clean-up of ``folio.functions.html`` written in DuckDB SQL."""
    name = r"regexp_extract(p, '^/?[A-Za-z][^\s/>]*')"
    head = r"regexp_extract(p, '^[^>]*')"
    fixed = (f"lower({name}) || regexp_replace(substr({head}, length({name}) + 1), "
             r"""'(=\s*)''([^'']*)''', '\1"\2"', 'g') || substr(p, length({head}) + 1)""".replace("{head}", head))
    decoded = f"replace(replace({col}, '&pound;', '£'), '&#163;', '£')"
    normalized = (f"array_to_string(list_transform(string_split({decoded}, '<'), "
                  f"lambda p, i: CASE WHEN i = 1 OR {name} = '' THEN p ELSE {fixed} END), '<')")
    return rf"regexp_replace({normalized}, '(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script>|\z)', '', 'g')"


_DUCK_TILE = r"""'(?s)<li\s(?:[^>]*?\s)?class="col-xs-6 col-sm-4 col-md-3 col-lg-3"[^>]*>(.*?)</li>'"""
_DUCK_ANCHOR = "regexp_extract(tile, '" + ANCHOR.replace("*+", "*") + "')"  # DuckDB has no possessive repeats
_DUCK_BARE = f"""regexp_replace({_DUCK_ANCHOR}, '"[^"]*"', '""', 'g')"""
_DUCK_HREF = (f"CASE WHEN regexp_matches({_DUCK_ANCHOR}, '{HREF}') THEN regexp_extract({_DUCK_ANCHOR}, '{HREF}', 1) "
              f"WHEN regexp_matches({_DUCK_BARE}, '{BARE_HREF}') THEN regexp_extract({_DUCK_BARE}, '{BARE_HREF}', 1) END")

LISTING_TILES_SQL = f"""
WITH t AS (
    SELECT fetch_id, run_id, site_id, page_no, regexp_extract_all({_duck_clean('html')}, {_DUCK_TILE}, 1) AS tiles
    FROM catalog_pages WHERE html IS NOT NULL)
SELECT fetch_id, run_id, site_id, page_no, CAST(pos - 1 AS INTEGER) AS pos, tiles[pos] AS tile
FROM t, generate_series(1, len(tiles)) AS g(pos)
"""

TILE_LINKS_SQL = f"""
WITH tiles AS ({LISTING_TILES_SQL})
SELECT t.fetch_id, t.run_id, t.site_id, t.page_no, t.pos, s.base_url || ({_DUCK_HREF}) AS url
FROM tiles t JOIN sites s ON s.site_id = t.site_id
"""

_KEPT_LINKS_SQL = f"""
WITH {_STOPS_SQL},
kept_pages AS (
    SELECT run_id, site_id, page_no, fetch_id, regexp_extract_all({_duck_clean('html')}, {_DUCK_TILE}, 1) AS tiles
    FROM kept WHERE rn = 1),
links AS (
    SELECT k.run_id, k.site_id, k.page_no, CAST(g.pos - 1 AS INTEGER) AS pos, s.base_url || ({_DUCK_HREF.replace('tile', 'k.tiles[g.pos]')}) AS url
    FROM kept_pages k, generate_series(1, len(k.tiles)) AS g(pos), sites s
    WHERE s.site_id = k.site_id)
"""

DUPLICATE_LINKS_SQL = f"""
{_KEPT_LINKS_SQL}
SELECT run_id, site_id, url, CAST(count(*) AS BIGINT) AS times FROM links WHERE url IS NOT NULL
GROUP BY run_id, site_id, url HAVING count(*) > 1
"""

REFETCH_QUEUE_SQL = f"""
{_KEPT_LINKS_SQL},
distinct_links AS (SELECT DISTINCT run_id, site_id, url FROM links WHERE url IS NOT NULL),
fetches AS (
    SELECT run_id, url, count(*) AS attempts, bool_or(html IS NOT NULL) AS any_good,
           arg_max(error, fetched_at::VARCHAR || lpad(CAST(fetch_id AS VARCHAR), 20, '0')) AS last_error
    FROM product_pages GROUP BY run_id, url)
SELECT l.run_id, l.site_id, l.url, CAST(coalesce(f.attempts, 0) AS BIGINT) AS attempts, f.last_error
FROM distinct_links l LEFT JOIN fetches f ON f.run_id = l.run_id AND f.url = l.url
WHERE NOT coalesce(f.any_good, false)
"""

CRAWL_STOP_REPORT_SQL = f"""
WITH {_STOPS_SQL},
tiles AS (
    SELECT run_id, site_id, sum(len(regexp_extract_all({_duck_clean('html')}, {_DUCK_TILE}, 1))) AS tiles_kept
    FROM kept WHERE rn = 1 GROUP BY run_id, site_id),
per_pair AS (
    SELECT run_id, site_id, count(*) AS fetches, max(CASE WHEN html IS NOT NULL THEN page_no END) AS last_good
    FROM catalog_pages GROUP BY run_id, site_id)
SELECT i.run_id, i.site_id, CAST(i.stop_page - 1 AS BIGINT) AS pages_kept,
       CAST(coalesce(t.tiles_kept, 0) AS BIGINT) AS tiles_kept, i.stop_page, i.stop_error,
       coalesce(p.last_good > i.stop_page, false) AS truncated, CAST(p.fetches AS BIGINT) AS fetches
FROM stop_info i JOIN per_pair p ON p.run_id = i.run_id AND p.site_id = i.site_id
LEFT JOIN tiles t ON t.run_id = i.run_id AND t.site_id = i.site_id
"""
