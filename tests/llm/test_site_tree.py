"""The style tree decides what is main text, with and without names on a page's elements."""

import pytest

from folio.llm import site_tree

STORY = "<h1>Title {n}</h1><p>The story of page {n} is told here in a few plain sentences.</p><p>It ends with page {n}, as all stories do.</p>"
TEXT = "Title {n} The story of page {n} is told here in a few plain sentences. It ends with page {n}, as all stories do."


def texts(spark, page, count=5):
    rows = [(i, f"https://a.example/{i}", page.replace("{n}", str(i)), 1, "x") for i in range(count)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, branch int, site string")
    return {row.page_id: row.text for row in site_tree.extract_main_text(pages).collect()}


def expected(count=5, text=TEXT):
    return {i: text.replace("{n}", str(i)) for i in range(count)}


def test_sections_without_names_are_judged_by_the_tree(spark):
    """Menu, advert and footer differ on every page and have no telling tag or class."""
    page = ("<body><div><ul><li><a href=/a>Link {n}</a><li><a href=/b>Other {n}</a></ul></div><div>Buy {n} now</div>"
            f"<div>{STORY}</div><div>Printed {{n}} times</div></body>")
    assert texts(spark, page) == expected()


def test_a_short_page_is_judged_by_its_site(spark):
    """One page's story is shorter than its advert; only the other pages tell which is which."""
    page = "<body><div>Advert number {n} of this site</div><div><p>{story}</p></div></body>"
    stories = ["Short."] + [f"Page {i} has much to say. " * 9 for i in range(1, 9)]
    rows = [(i, f"https://a.example/{i}", page.replace("{n}", str(i)).replace("{story}", story)) for i, story in enumerate(stories)]
    found = site_tree.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {i: story.strip() for i, story in enumerate(stories)}
    assert site_tree.main_text(rows[0][2]) != "Short."


@pytest.mark.parametrize("page", [
    f"<body><form action=/x><div>{STORY}</div></form></body>",
    f'<body class="social"><header>Site {{n}}</header><div>{STORY}</div></body>',
    f'<body><section class="main-offer">Offer {{n}}</section><div class="text">{STORY}</div></body>',
    f"<body><header><p>Site {{n}}</p></header>{STORY}</body>",
    f"<body><main><article>{STORY}</article><div class='comments'>Reader {{n}} liked it</div></main></body>",
])
@pytest.mark.parametrize("count", [1, 5])
def test_names_do_not_outweigh_the_text(spark, page, count):
    assert texts(spark, page, count) == expected(count)


def test_a_paragraph_named_for_its_subject_stays(spark):
    page = f'<body><article>{STORY}<p class="social-history">Work {{n}} changed.</p><p class="share">Share {{n}}</p></article></body>'
    assert texts(spark, page) == expected(text=f"{TEXT} Work {{n}} changed.")


def test_copies_of_one_page_keep_their_text(spark):
    page = f"<body><nav>Menu</nav><article>{STORY}</article></body>".replace("{n}", "7")
    assert texts(spark, page) == dict.fromkeys(range(5), TEXT.replace("{n}", "7"))


def test_links_inside_the_story_stay(spark):
    page = f'<body><div>{STORY}<p>See <a class="ref" href=/x>page {{n}}</a>.</p><ul><li><a href=/y>Source {{n}}</a></ul></div></body>'
    assert texts(spark, page) == expected(text=f"{TEXT} See page {{n}}. Source {{n}}")


def test_inline_elements_do_not_part_words():
    page = '<article><p>One<b class="x">two</b> <i id=y>three</i><span class="ad">ad</span>four</p><p><span class="ad">ad</span>five</p></article>'
    assert site_tree.main_text(page) == "Onetwo threefour five"
