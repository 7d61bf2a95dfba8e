"""The crawl jobs compared with their expected SQL on the small and the odd tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from folio import jobs
from folio.plans import crawl

from conftest import assert_same_rows, duck

CASES = [
    (jobs.fetch_error_summary, crawl.FETCH_ERROR_SUMMARY_SQL),
    (jobs.fetch_pages, crawl.FETCH_PAGES_SQL),
    (jobs.page_urls, crawl.PAGE_URLS_SQL),
    (jobs.crawl_listing, crawl.CRAWL_LISTING_SQL),
    (jobs.listing_tiles, crawl.LISTING_TILES_SQL),
    (jobs.tile_links, crawl.TILE_LINKS_SQL),
    (jobs.duplicate_links, crawl.DUPLICATE_LINKS_SQL),
    (jobs.refetch_queue, crawl.REFETCH_QUEUE_SQL),
    (jobs.crawl_stop_report, crawl.CRAWL_STOP_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_crawl_job_matches_expected_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def shop(spark, folder, anchors):
    """Tables of one run and site whose first listing page has a tile around each anchor."""
    tiles = "".join(f'<li class="col-xs-6 col-sm-4 col-md-3 col-lg-3"><p>{anchor}</p></li>' for anchor in anchors)
    fetch = (1, 1, 1, "u", datetime(2025, 1, 1), 200, tiles, None)
    kinds = "fetch_id long, run_id long, site_id long, url string, fetched_at timestamp_ntz, status int, html string, error string"
    tables = {
        "crawl_runs": spark.createDataFrame([(1, None)], "run_id long, max_pages int"),
        "sites": spark.createDataFrame([(1, "http://a.example/")], "site_id long, base_url string"),
        "catalog_pages": spark.createDataFrame([(*fetch, 1)], f"{kinds}, page_no long"),
        "product_pages": spark.createDataFrame([], kinds),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_links_in_any_form_of_attribute_are_read(spark, tmp_path):
    anchors = ['<a title="a > b" href="0">', "<A HREF = '1'>", "<a title=\"no href=x\" href=2 class=y>", '<a href="3>">', '<a title="5" disc" href="4">x</a>', '<a href="">']
    root = shop(spark, tmp_path / "shop", anchors)
    links = jobs.tile_links(spark, root)
    assert {row.pos: row.url.removeprefix("http://a.example/") for row in links.collect()} == {0: "0", 1: "1", 2: "2", 3: "3>", 4: "4", 5: ""}


def test_a_link_after_thousands_of_attributes_is_read(spark, tmp_path):
    anchor = f"<a{' data-x="1"' * 20_000} href=\"x\">"
    root = shop(spark, tmp_path / "shop", [anchor, anchor])
    assert [(row.url, row.times) for row in jobs.duplicate_links(spark, root).collect()] == [("http://a.example/x", 2)]
    assert_same_rows(jobs.duplicate_links(spark, root), duck(root), crawl.DUPLICATE_LINKS_SQL)


def test_a_tile_without_a_link_does_not_stop_the_scrape(spark, tmp_path):
    root = shop(spark, tmp_path / "shop", ['<a href="x">', "<a name='href=y'>", '<a href="x">', "none"])
    marked = crawl.scrape_marked(*[spark.read.parquet(f"{root}/{name}.parquet") for name in ("crawl_runs", "catalog_pages", "product_pages", "sites")])
    assert {row.pos: row.reasons for row in marked.collect()} == {0: ["fetch"], 1: ["link"], 2: ["fetch"], 3: ["link"]}
    for job, sql in ((jobs.duplicate_links, crawl.DUPLICATE_LINKS_SQL), (jobs.refetch_queue, crawl.REFETCH_QUEUE_SQL)):
        assert [row.url for row in job(spark, root).collect()] == ["http://a.example/x"]
        assert_same_rows(job(spark, root), duck(root), sql)
    with pytest.raises(PySparkException, match="tile without a link"):
        jobs.tile_links(spark, root).collect()
