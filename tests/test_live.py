"""Live crawls of made-up shop sites that are kept in files."""

from __future__ import annotations

from datetime import datetime

from folio.plans import live, load
from folio.sources.warehouse import Warehouse

from test_pages import PAGE

TILE = '<li class="col-xs-6 col-sm-4 col-md-3 col-lg-3"><h3><a href="{}">x</a></h3></li>'


def _site(folder, listings, products):
    """Write listing pages (number: product names) and product pages (name: code) of a made-up site."""
    folder.mkdir()
    for number, names in listings.items():
        (folder / f"page-{number}.html").write_text("".join(map(TILE.format, names)), encoding="utf-8")
    for name, code in products.items():
        (folder / name).write_text(PAGE.replace("ABC123", code), encoding="utf-8")
    return f"file://{folder}/"


def test_sites_are_crawled_and_loaded_apart(spark, tmp_path):
    good = _site(tmp_path / "good", {1: ["a", "gone"], 2: [], 3: ["b"], 5: ["late"]}, {"a": "A1", "b": "SHARED", "late": "L1"})
    twice = _site(tmp_path / "twice", {1: ["c", "d", "d"]}, {"c": "C1", "d": "D1"})
    last = _site(tmp_path / "last", {1: ["e"]}, {"e": "SHARED"})
    sites = spark.createDataFrame([(1, good), (2, twice), (3, last), (4, f"file://{tmp_path}/none/")], "site_id long, base_url string")
    fetching = live.Fetching(parallelism=2, allow_file=True)

    for wave in (1, 4):
        pages, stops = live.crawl_listings(sites, str(tmp_path / f"wave{wave}"), fetching, wave)
        assert sorted((r["site_id"], r["page_no"], r["stop_page"]) for r in pages.collect()) == [(1, 1, 4), (1, 2, 4), (1, 3, 4), (2, 1, 2), (3, 1, 2)]
        assert sorted((r["site_id"], r["stop_page"], bool(r["stop_error"])) for r in stops.collect()) == [(1, 4, True), (2, 2, True), (3, 2, True), (4, 1, True)]

        saved = spark.read.parquet(str(tmp_path / f"wave{wave}" / "stops"))
        assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, stops.collect()))

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    now = load.timestamp_literal(datetime(2025, 1, 2))
    result = live.refresh_live(warehouse, sites, now, str(tmp_path / "run1"), fetching)
    assert sorted(r["upc"] for r in result.books.collect()) == ["a1", "shared"]
    assert [(r["site_id"], r["upc"], r["rows"]) for r in result.rejected.collect()] == [(2, "d1", 2)]
    assert [(r["url"], r["reasons"]) for r in result.quarantine.collect()] == [(f"{good}gone", ["fetch"])]
    before = sorted(map(tuple, result.books.collect()))
    again = live.refresh_live(warehouse, sites, now, str(tmp_path / "run2"), fetching)
    assert sorted(map(tuple, again.books.collect())) == before


def test_no_sites(spark, tmp_path):
    none = spark.createDataFrame([], "site_id long, base_url string")
    pages, stops = live.crawl_listings(none, str(tmp_path / "none"))
    assert pages.count() == stops.count() == 0
