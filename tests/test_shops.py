"""Learning how new shops state facts, choosing pages to fetch again, and comparing live prices, on made-up pages and prices."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from folio.plans import live, load, recrawl, shops
from folio.schema import RECORD_FIELDS

FACTS = ", ".join(f"{c} string" for c in RECORD_FIELDS)


def page(shop: int, facts: dict, others: list[str], sold: bool = True) -> str:
    """A made-up product page; the shop's other products repeat its classes before or after the facts."""
    more = "".join(f'<li><b class="c{RECORD_FIELDS.index("price")}">£{price}</b></li>' for price in others)
    lines = [f'<p>{c}{shop}: <b class="c{i}">{"£" if "price" in c or c == "tax" else ""}{facts[c]}{" copies" if c == "stock" else ""}</b></p>'
             for i, c in enumerate(RECORD_FIELDS) if facts[c] is not None]
    body = "".join(lines) if sold else "<p>No longer sold.</p>"
    return f"<ul>{more}</ul>{body}" if shop % 2 else f"{body}<ul>{more}</ul>"


def test_facts_of_unread_pages_follow_from_a_few_examples(spark, tmp_path):
    random.seed(11)
    pages, examples, expected = [], [], {}
    for number in range(240):
        shop, sold = number % 3, number < 60 or number % 9 > 0
        facts = {c: str(random.randint(1, 5) if c in ("rate", "reviews", "stock") else round(random.uniform(1, 2000), 2)) for c in RECORD_FIELDS}
        facts |= {"upc": f"{random.getrandbits(64):x}", "category": random.choice(["Crime & Law", "Art"]), "tax": None if shop == 1 else facts["tax"]}
        if number % 7 == 0:
            facts["reviews"] = None
        pages.append((number, shop, f"u{number}", page(shop, facts, [f"{random.randint(1, 99)}.00" for _ in range(2)], sold)))
        if number < 30:
            examples.append((number, *facts.values()))
        else:
            expected[number] = tuple(facts.values()) if sold else (None,) * 10
    pages += [(900, 0, "no page", None), (901, 77, "shop without examples", pages[0][3]), (902, None, "no shop", pages[0][3])]
    expected |= dict.fromkeys((900, 901, 902), (None,) * 10)
    told = spark.createDataFrame(examples + [(999, *["x"] * 10)], f"page_id long, {FACTS}")
    done = shops.onboard_shops(spark.createDataFrame(pages, "page_id long, shop_id long, url string, html string"), told, str(tmp_path / "shops"))
    assert {row["page_id"]: tuple(row[c] for c in RECORD_FIELDS) for row in done.facts.collect()} == expected
    report = done.report.agg(F.sum("examples"), F.sum("right")).first()
    assert report[0] == 300 and report[1] >= 290
    again = shops.read_facts(spark.createDataFrame(pages[50:51], "page_id long, shop_id long, url string, html string"), spark.read.parquet(f"{tmp_path}/shops/rules").where("held IS NULL").drop("held"))
    assert again.first()["upc"] == expected[50][0]


def test_no_examples_mean_no_facts(spark, tmp_path):
    pages = spark.createDataFrame([(1, 1, "u", "<p>1</p>")], "page_id long, shop_id long, url string, html string")
    done = shops.onboard_shops(pages, spark.createDataFrame([], f"page_id long, {FACTS}"), str(tmp_path / "none"))
    assert [row["upc"] for row in done.facts.collect()] == [None] and done.report.count() == 0


def test_pages_with_likely_new_prices_are_chosen(spark):
    random.seed(12)
    runs = [(run, datetime(2025, 1, 1) + timedelta(days=7 * run, hours=random.randint(0, 9))) for run in range(8)]
    sightings = [(run, site, f"u{url}", random.choice([1.0, 1.0, 2.5, None])) for run, site, url in itertools.product(range(8), range(3), range(15)) if random.random() < 0.6]
    sightings = [s for s in sightings if (s[0], s[1]) != (7, 2)] + sightings[:40]
    prices = defaultdict(dict)
    for run, site, url, price in sightings:
        if price is not None:
            prices[site, url][run] = max(price, prices[site, url].get(run, 0))
    started, at, stats = dict(runs), datetime(2025, 4, 1), []
    for key, seen in prices.items():
        order = sorted(seen)
        stats.append((key, sum(seen[a] != seen[b] for a, b in itertools.pairwise(order)), (started[order[-1]] - started[order[0]]) / timedelta(days=1), order[-1]))
    usual = sum(s[2] for s in stats) / sum(s[1] for s in stats)
    latest = {site: max(s[3] for s in stats if s[0][0] == site) for site in range(3)}
    expected = sorted((-(1 - math.exp(-(changes + 1) / (days + usual) * ((at - started[last]) / timedelta(days=1)))), *key, changes)
                      for key, changes, days, last in stats if last == latest[key[0]])[:9]
    table = spark.createDataFrame(sightings, "run_id long, site_id long, url string, price double")
    found = recrawl.recrawl_plan(table, spark.createDataFrame(runs, "run_id long, started_at timestamp_ntz"), load.timestamp_literal(at), 9).collect()
    assert [(r["site_id"], r["url"], r["rank"], r["changes"]) for r in sorted(found, key=lambda r: r["rank"])] == [(*e[1:3], i + 1, e[3]) for i, e in enumerate(expected)]
    same = table.withColumn("price", F.lit(3.0))
    flat = recrawl.recrawl_plan(same, spark.createDataFrame(runs, "run_id long, started_at timestamp_ntz"), load.timestamp_literal(at), 5)
    assert {r["chance"] for r in flat.collect()} == {0.0}


def test_prices_are_compared_per_code(spark):
    records = spark.createDataFrame([("a", 2, "y", 5.0), ("a", 1, "z", 5.0), ("a", 1, "x", 5.0), ("a", 3, "w", 9.0), ("A", 3, "v", 1.0)], "upc string, site_id long, url string, price double")
    books = spark.createDataFrame([("a", 4.5), ("b", 1.0)], "upc string, price float")
    found = {tuple(row) for row in live.compare_prices(records, books).collect()}
    assert found == {("a", 3, 5.0, 9.0, 1, "x", 4.5), ("A", 1, 1.0, 1.0, 3, "v", None)}
