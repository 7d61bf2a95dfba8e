"""Approximate answers within their bounds, the SQL surface, pandas parts, databases and fetching."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from folio import jobs
from folio.operators import approx, batches
from folio.plans import sql as sql_plan
from folio.sources import http

from conftest import assert_same_rows, duck
from folio.operators import report


def test_quantiles_within_rank_error(spark, sf001):
    got = {r["rate"]: r for r in jobs.approx_price_quantiles(spark, sf001).collect()}
    pdf = spark.read.parquet(f"{sf001}/book_batches.parquet").select("rate", "price").toPandas().dropna()
    assert set(got) == set(pdf["rate"].unique())
    for rate, grp in pdf.groupby("rate"):
        values = grp["price"].sort_values().to_numpy()
        n = len(values)
        assert got[rate]["rows"] == n
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = got[rate][name]
            lo, hi = (values < v).sum(), (values <= v).sum()
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_products_within_five_percent(spark, odd):
    got = {r["category"]: r for r in jobs.approx_distinct_products(spark, odd).collect()}
    pdf = spark.read.parquet(f"{odd}/book_batches.parquet").select("category", "upc").toPandas()
    for cat, grp in pdf.groupby("category", dropna=False):
        key = None if pd.isna(cat) else cat
        exact = grp["upc"].dropna().nunique()
        assert got[key]["rows"] == len(grp)
        assert abs(got[key]["products"] - exact) <= 0.05 * exact


def test_top_categories_bounds(spark, sf001):
    batches_df = spark.read.parquet(f"{sf001}/book_batches.parquet")
    n = batches_df.count()
    exact = {r["category"]: r["count"] for r in batches_df.groupBy("category").count().collect() if r["category"]}
    got = {r["category"]: r["est_rows"] for r in jobs.approx_top_categories(spark, sf001).collect()}
    assert "general" in got
    for cat, c in exact.items():
        if c >= 0.05 * n:
            assert cat in got
    for cat, est in got.items():
        assert exact[cat] >= (0.05 - 0.01) * n
        assert abs(est - exact[cat]) <= 0.01 * n


def test_top_categories_with_few_counters_on_skewed_rows(spark):
    # Made-up rows: one category holds a third of the rows, many categories are rare.
    rows = [("hot",)] * 3000 + [(f"c{i % 400}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "category string").repartition(7)
    got = {r["category"]: r["est_rows"] for r in approx.approx_top_categories(df, 0.2, counters=20).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 3000) <= 9000 / 21


def test_sampled_report_shape(spark, sf001):
    full = jobs.approx_stock_report(spark, sf001, fraction=1.0)
    assert_same_rows(full, duck(sf001), report.STOCK_REPORT_SQL)
    assert jobs.approx_stock_report(spark, sf001, fraction=0.5, seed=3).columns == full.columns


def test_sql_file_rules(spark, tmp_path):
    one = tmp_path / "one.sql"
    one.write_text("SELECT 1 AS x;\n")
    assert sql_plan.run_sql_file(spark, f"file://{one}").collect()[0]["x"] == 1
    two = tmp_path / "two.sql"
    two.write_text("SELECT 1 AS x; SELECT 2 AS y;")
    with pytest.raises(ParseException):
        sql_plan.run_sql_file(spark, f"file://{two}")


def test_saved_report_file_matches_report(spark, sf001):
    assert_same_rows(jobs.run_sql_file(spark, sf001), duck(sf001), report.CATEGORY_STOCK_SQL)


def test_adhoc_query_with_parameters(spark, sf001):
    out = jobs.adhoc_query(spark, sf001, "SELECT count(*) AS n FROM books WHERE stock <= :t", {"t": 2})
    assert out.first()["n"] == spark.read.parquet(f"{sf001}/books.parquet").filter("stock <= 2").count()


def test_map_batches_keeps_every_row(spark, odd):
    df = spark.read.parquet(f"{odd}/book_batches.parquet")
    out = batches.map_batches(df, lambda p: p[["run_id", "upc"]], "run_id long, upc string", parts=5, key="run_id")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, df.select("run_id", "upc").collect()), key=str)


@pytest.mark.parametrize("job", [jobs.books_jdbc_export, jobs.books_jdbc_import])
def test_database_round_trip(spark, odd, job):
    assert_same_rows(job(spark, odd), duck(odd), report.BOOKS_SCAN_SQL)


def test_import_does_not_depend_on_part_count(spark, sf001):
    a = sorted(map(tuple, jobs.books_jdbc_import(spark, sf001, parts=1).collect()))
    b = sorted(map(tuple, jobs.books_jdbc_import(spark, sf001, parts=7).collect()))
    assert a == b and len(a) == 262


def test_fetch_file_urls_only_when_asked(spark, tmp_path):
    page = tmp_path / "page-1.html"
    page.write_text("<html>£1</html>", encoding="utf-8")
    latin = tmp_path / "page-2.html"
    latin.write_bytes("<html>£2</html>".encode("iso-8859-1"))
    urls = spark.createDataFrame([(f"file://{page}",), (f"file://{latin}",), (f"file://{tmp_path}/missing.html",)], "url string")
    got = {r["url"].rsplit("/", 1)[1]: r for r in http.fetch_pages(urls, 2, allow_file=True).collect()}
    assert got["page-1.html"]["html"] == "<html>£1</html>"
    assert got["page-2.html"]["html"] == "<html>£2</html>"
    assert got["missing.html"]["html"] is None and got["missing.html"]["error"]
    refused = http.fetch_pages(urls, 2).filter(F.col("html").isNotNull()).count()
    assert refused == 0


def test_live_crawl_stops_at_the_first_failed_page(spark, tmp_path):
    # Made-up listing pages: page 2 has no tiles, page 5 is missing, page 6 exists but follows the gap.
    site = tmp_path / "site"
    site.mkdir()
    for n in (1, 2, 3, 4, 6):
        tile = '' if n == 2 else '<li class="col-xs-6 col-sm-4 col-md-3 col-lg-3"><a href="x">x</a></li>'
        (site / f"page-{n}.html").write_text(f"<ol>{tile}</ol>", encoding="utf-8")
    template = f"file://{site}/page-%d.html"
    pages, stop, error = http.crawl_listing_live(spark, template, str(tmp_path / "saved"), wave=3, parallelism=2,
                                                 allow_file=True)
    assert stop == 5 and error
    assert sorted(r["page_no"] for r in pages.collect()) == [1, 2, 3, 4]
    capped, stop, error = http.crawl_listing_live(spark, template, str(tmp_path / "saved_capped"), max_pages=2,
                                                  wave=3, allow_file=True)
    assert stop == 3 and error is None and capped.count() == 2
