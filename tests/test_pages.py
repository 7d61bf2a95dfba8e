"""Page clean-up and product extraction against a plain-Python reading of the same rules."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from folio import jobs
from folio.functions import html as html_fn
from folio.plans import crawl

RATES = {"one": 1, "two": 2, "three": 3, "four": 4, "five": 5}


def py_normalize(h: str) -> str:
    h = h.replace("&pound;", "£").replace("&#163;", "£")

    def fix(m):
        attrs = re.sub(r"(=\s*)'([^']*)'", r'\1"\2"', m.group(2))
        return "<" + m.group(1).lower() + attrs

    return re.sub(r"<(/?[A-Za-z][^\s/>]*)([^<>]*)", fix, h)


def py_strip(h: str) -> str:
    out, i, low = [], 0, h.lower()
    while True:
        c, s = h.find("<!--", i), low.find("<script", i)
        starts = [p for p in (c, s) if p >= 0]
        if not starts:
            out.append(h[i:])
            return "".join(out)
        start = min(starts)
        out.append(h[i:start])
        if start == c:
            end = h.find("-->", start + 4)
            i = len(h) if end < 0 else end + 3
        else:
            end = low.find("</script>", start)
            i = len(h) if end < 0 else end + len("</script>")


def py_record(html: str | None):
    """(ten fields, reasons) for one fetched page."""
    if html is None:
        return None, ["fetch"]
    page = py_strip(py_normalize(html))
    f = dict.fromkeys(["upc", "item_type", "price_excl_tax", "price_incl_tax", "tax", "stock", "reviews"])
    t = re.search(r'<table\s(?:[^>]*?\s)?class="table table-striped"[^>]*>.*?</table>', page, re.S)
    if t:
        cells = re.findall(r"<td(?:\s[^>]*)?>.*?</td>", t.group(0), re.S)[:7]
        cells += [None] * (7 - len(cells))

        def text(c):
            m = c and re.fullmatch(r"<td>([^\n]*)</td>", c)
            return m.group(1) if m else None

        def money(c):
            m = c and re.fullmatch(r"<td>£([^\n]*)</td>", c)
            return m.group(1) if m else None

        def integer(s):
            return int(s.strip()) if s is not None and re.fullmatch(r"\s*[+-]?\d+\s*", s) else None

        f["upc"] = text(cells[0]).lower() if text(cells[0]) is not None else None
        f["item_type"] = text(cells[1]).lower() if text(cells[1]) is not None else None
        f["price_excl_tax"], f["price_incl_tax"], f["tax"] = money(cells[2]), money(cells[3]), money(cells[4])
        m = cells[5] and re.search(r"stock \(([^\n]*?) available\)</td>$", cells[5])
        f["stock"] = integer(m.group(1)) if m else None
        f["reviews"] = integer(text(cells[6]))
    crumb = re.search(r'<ul\s(?:[^>]*?\s)?class="(?:[^"]*\s)?breadcrumb(?:\s[^"]*)?"[^>]*>.*?</ul>', page, re.S)
    slug = crumb and re.search(r"/books/([^\n]*?)_", crumb.group(0))
    f["category"] = slug.group(1).lower() if slug else None
    word = re.search(r'"star-rating ([^\n]*?)"', page)
    f["rate"] = RATES.get(word.group(1).strip().lower()) if word else None
    price = re.search(r'<p class="price_color">£([^\n]*?)</p>', page)
    text_price = price.group(1).strip() if price else None
    f["price"] = float(text_price) if text_price and re.fullmatch(r"[+-]?\d+(\.\d+)?", text_price) else None
    order = ["upc", "item_type", "price_excl_tax", "price_incl_tax", "tax", "stock", "reviews", "category", "rate", "price"]
    return f, [k for k in order if f[k] is None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extraction_matches_brute_force(spark, folder):
    from conftest import data_root

    root = f"{data_root()}/{folder}"
    rows = pq.read_table(f"{root}/product_pages.parquet", columns=["fetch_id", "html"]).to_pylist()
    expected_good, expected_bad = {}, {}
    for r in rows:
        fields, reasons = py_record(r["html"])
        if reasons:
            expected_bad[r["fetch_id"]] = reasons
        else:
            expected_good[r["fetch_id"]] = fields
    good = {r["fetch_id"]: r.asDict() for r in jobs.extract_products(spark, root).collect()}
    bad = {r["fetch_id"]: r["reasons"] for r in jobs.extract_products_quarantine(spark, root).collect()}
    assert bad == expected_bad
    assert set(good) == set(expected_good)
    for k, fields in expected_good.items():
        for name, value in fields.items():
            got = good[k][name]
            assert (round(got, 6) if isinstance(got, float) else got) == value, (k, name)


PAGE = """<html><body>
<ul class="breadcrumb"><li><a href="../category/books_1/index.html">Books</a></li>
<li><a href="../category/books/sci_fi_7/index.html">Science Fiction</a></li></ul>
<!-- <p class="price_color">£0.02</p> -->
<script>var x = '<p class="price_color">£0.03</p>';</script>
<p class="price_color">$9.99</p><p class="price_color">£12.50</p>
<p class="star-rating THREE"></p>
<table class="table table-striped">
<tr><th>UPC</th><td>ABC123</td></tr><tr><th>Type</th><td></td></tr>
<tr><td>£10.00</td></tr><tr><td>£12.50</td></tr><tr><td>£2.50</td></tr>
<tr><td>In stock (3 available)</td></tr><tr><td>4</td></tr><tr><td>ignored</td></tr>
</table><p class="star-rating One"></p></body></html>"""


def test_only_single_quoted_values_change_quotes(spark):
    # Made-up tags, each with the form it must take.
    expected = {
        """<A onclick="go(x='1')" title='a > b'>it's</A>""": """<a onclick="go(x='1')" title="a > b">it's</a>""",
        """<P Class = 'x'  id='y'>a='b'</P>""": """<p Class = "x"  id="y">a='b'</p>""",
        """<img alt='' src="a'b">&#163;5 &amp; 'c'""": """<img alt="" src="a'b">£5 &amp; 'c'""",
        "1 < 2 > 0, don't <b>x='y'</b>": "1 < 2 > 0, don't <b>x='y'</b>",
    }
    rows = spark.createDataFrame([(h,) for h in expected], "html string")
    assert dict(rows.select("html", html_fn.normalize_html(F.col("html"))).collect()) == expected


def test_strip_matches_brute_force(spark, sf0001):
    rows = pq.read_table(f"{sf0001}/catalog_pages.parquet", columns=["fetch_id", "html"]).to_pylist()
    expected = {r["fetch_id"]: py_strip(r["html"]) for r in rows if r["html"] is not None}
    got = {r["fetch_id"]: r["html"] for r in jobs.strip_scripts_comments(spark, sf0001).filter("kind = 'listing'").collect()}
    assert got == expected
    tricky = "a<!-- x <script> -->b<SCRIPT>c</script>d<script>never closed"
    out = spark.createDataFrame([(tricky,)], "h string").select(html_fn.strip_scripts_comments(F.col("h"))).first()[0]
    assert out == py_strip(tricky) == "abd"


def test_select_elements_rules(spark):
    # Made-up raw page.
    page = ("<ul><LI class='a b'>x</LI><li class=\"b\">y</li><!-- <li class='b'>no</li> -->"
            "<li class=\"b c\">z</li><li class=\"bb\">w</li><li class=\"b\">open</ul>")
    df = spark.createDataFrame([(page,)], "html string")
    one = df.select(html_fn.select_elements(F.col("html"), "li", "b")).first()[0]
    assert one == ["<LI class='a b'>x</LI>", '<li class="b">y</li>', '<li class="b c">z</li>']
    exact = df.select(html_fn.select_elements(F.col("html"), "li", "a b")).first()[0]
    assert exact == ["<LI class='a b'>x</LI>"]


def test_crawl_prefix_rules(spark):
    runs = spark.createDataFrame([(1, None), (2, 2)], "run_id long, max_pages int")
    rows = [
        # run 1: pages 1, 2 good, 3 times out, 4 good again (a truncated crawl), page 2 fetched twice
        (1, 1, 1, 1, "2025-01-01 00:00:01", "<p>1</p>", None),
        (2, 1, 1, 2, "2025-01-01 00:00:02", "<p>2a</p>", None),
        (3, 1, 1, 2, "2025-01-01 00:00:09", "<p>2b</p>", None),
        (4, 1, 1, 3, "2025-01-01 00:00:03", None, "timeout"),
        (5, 1, 1, 4, "2025-01-01 00:00:04", "<p>4</p>", None),
        # run 2 is cut by max_pages = 2
        (6, 2, 1, 1, "2025-01-02 00:00:01", "<p>1</p>", None),
        (7, 2, 1, 2, "2025-01-02 00:00:02", "<p>2</p>", None),
        (8, 2, 1, 3, "2025-01-02 00:00:03", "<p>3</p>", None),
        # site 2 of run 1 fails on page 1
        (9, 1, 2, 1, "2025-01-01 00:00:01", None, "HTTP Error 404"),
    ]
    listing = spark.createDataFrame(rows, "fetch_id long, run_id long, site_id long, page_no long, fetched_at string, "
                                          "html string, error string").withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")).withColumn("url", F.lit("u"))
    kept = {(r["run_id"], r["site_id"], r["page_no"]): (r["html"], r["stop_page"], r["stop_error"])
            for r in crawl.crawl_listing(runs, listing).collect()}
    assert kept == {(1, 1, 1): ("<p>1</p>", 3, "timeout"), (1, 1, 2): ("<p>2a</p>", 3, "timeout"),
                    (2, 1, 1): ("<p>1</p>", 3, None), (2, 1, 2): ("<p>2</p>", 3, None)}
    report = {(r["run_id"], r["site_id"]): (r["pages_kept"], r["stop_page"], r["truncated"], r["fetches"])
              for r in crawl.crawl_stop_report(runs, listing).collect()}
    assert report == {(1, 1): (2, 3, True, 5), (2, 1): (2, 3, False, 3), (1, 2): (0, 1, False, 1)}


def test_stale_books_matches_brute_force(spark):
    from conftest import data_root

    root = f"{data_root()}/sf0.1"
    mentioned = {r["upc"] for r in pq.read_table(f"{root}/book_batches.parquet", columns=["upc"]).to_pylist()}
    for r in pq.read_table(f"{root}/product_pages.parquet", columns=["html"]).to_pylist():
        fields, reasons = py_record(r["html"])
        if not reasons:
            mentioned.add(fields["upc"])
    books = pq.read_table(f"{root}/books.parquet", columns=["upc"]).to_pylist()
    expected = sorted(b["upc"] for b in books if b["upc"] not in mentioned)
    got = sorted(r["upc"] for r in jobs.stale_books(spark, root).collect())
    assert got == expected


# Made-up page parts: elements inside others of their name, stray and missing closing tags, a longer tag name.
NESTED = ["<p>", "<P class='a'>", '<p class="b a">', "</p>", "</P>", "text", "<pre>", "</pre>", "<!-- <p> -->", "<script>'</p>'</script>", "\n"]


def _expected_elements(page, css_class, whole):
    page = re.sub(r"(?is)<!--.*?-->|<script.*?</script>", "", page)
    tags = [(m.start(), m.end(), m[0].lower()) for m in re.finditer(r"(?i)</?p(?:\s[^>]*)?>", page)]
    found, stack = [], []
    for i, (start, end, tag) in enumerate(tags):
        if tag != "</p>":
            stack.append((start, tag))
            if not whole:
                found += [(start, tag, e) for _, e, t in tags[i:] if t == "</p>"][:1]
        elif stack and whole:
            found.append((*stack.pop(), end))
    return [page[start:end] for start, tag, end in sorted(found) if css_class is None or re.search(rf"""['" ]{css_class}['"]""", tag)]


@pytest.mark.parametrize("css_class", [None, "a"])
@pytest.mark.parametrize("whole", [False, True])
def test_every_opening_tag_gives_an_element(spark, css_class, whole):
    random.seed(3)
    pages = ["".join(random.choices(NESTED, k=random.randint(0, 25))) for _ in range(200)]
    df = spark.createDataFrame([(page,) for page in pages], "html string")
    found = [row[0] for row in df.select(html_fn.select_elements(F.col("html"), "p", css_class, whole)).collect()]
    assert found == [_expected_elements(page, css_class, whole) for page in pages]


def test_bad_pages_are_saved_beside_the_records(spark, sf0001):
    folder = jobs.save_extraction(spark, sf0001)
    good, bad = jobs.extract_products(spark, sf0001, folder), jobs.extract_products_quarantine(spark, sf0001, folder)
    saved = spark.read.parquet(folder)
    assert good.count() == saved.where("outcome = 'records'").count() > 0
    assert bad.count() == saved.where("outcome = 'quarantine' AND size(reasons) > 0").count() > 0
    assert saved.count() == spark.read.parquet(f"{sf0001}/product_pages.parquet").count()
