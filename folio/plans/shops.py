"""Reading the product pages of new shops after a person has read a few of them.

For each shop and fact, the job learns the shortest text that stands before the fact, and
nowhere else, on the pages that were read, with the character that follows the fact.
The learned rules are a small table that is saved and reads later pages too.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.schema import RECORD_FIELDS

# Longest text before a fact, in characters, and the share of a shop's read pages that a rule must fit.
LONGEST_BEFORE = 240
LEAST_FIT = 0.5

# Examples are dealt into so many groups, each of which is held back once to measure the rules.
FOLDS = 5

# Copies of the rules that a shop's pages are dealt to, as one shop may have most of the pages.
SPREAD = 16

_STARTS = "<>\"' "
CANDIDATES = "shop_id long, fact string, fold int, before string, after string"


def places(html: str, value: str) -> set[tuple[str, str]]:
    """(text before, character after) of every place of a value in a page, for all texts that occur only once in it."""
    found, at = set(), html.find(value)
    while at >= 0:
        end = at + len(value)
        whole = not (html[at - 1 : at].isalnum() and value[0].isalnum()) and not (html[end : end + 1].isalnum() and value[-1].isalnum())
        if whole and end < len(html):
            for start in range(at - 1, max(at - LONGEST_BEFORE, 0) - 1, -1):
                if html[start] in _STARTS and html.count(html[start:at]) == 1:
                    found.add((html[start:at], html[end]))
        at = html.find(value, at + 1)
    return found


def _candidates(frames):
    for frame in frames:
        rows = [
            (page.shop_id, fact, page.fold, *place)
            for page in frame.itertuples() for fact in RECORD_FIELDS if getattr(page, fact)
            for place in places(page.html, getattr(page, fact))
        ]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in CANDIDATES.split(", ")])


def learn_rules(pages: DataFrame, examples: DataFrame) -> DataFrame:
    """shop_id, fact, held, before and after: how each shop states each fact.

    ``examples`` has the facts of some of the ``pages`` (page_id, shop_id, html), null where a page
    doesn't state one. Rules with ``held`` null follow from all examples; those with a number, from
    all but the examples of that group. Facts that too few examples state alike have no rule.
    """
    read = pages.where("html IS NOT NULL").select("page_id", "shop_id", "html").join(examples, "page_id").withColumn("fold", _fold())
    copies = F.explode(F.array(F.lit(None).cast("int"), *[F.lit(i) for i in range(FOLDS)])).alias("held")
    seen = F.col("held").isNull() | (F.col("held") != F.col("fold"))
    fits = read.mapInPandas(_candidates, CANDIDATES).select("*", copies).where(seen).groupBy("shop_id", "fact", "held", "before", "after").agg(F.count(F.lit(1)).alias("fits"))
    facts = F.explode(F.array_compact(F.array(*[F.when(F.length(c) > 0, F.lit(c)) for c in RECORD_FIELDS]))).alias("fact")
    stated = read.select("shop_id", "fold", facts).select("*", copies).where(seen).groupBy("shop_id", "fact", "held").agg(F.count(F.lit(1)).alias("stated"))
    best = fits.groupBy("shop_id", "fact", "held").agg(F.min_by(F.struct("before", "after", "fits"), F.struct(-F.col("fits"), F.length("before"), "before", "after")).alias("rule"))
    same = (best["shop_id"] == stated["shop_id"]) & (best["fact"] == stated["fact"]) & best["held"].eqNullSafe(stated["held"])
    return best.join(stated, same).where(F.col("rule.fits") >= LEAST_FIT * F.col("stated")).select(
        best["shop_id"], best["fact"], best["held"], "rule.before", "rule.after")


def _fold() -> Column:
    return F.pmod(F.xxhash64("page_id"), F.lit(FOLDS)).cast("int")


def _read_fact(fact: str) -> Column:
    rule, html = F.col("rules")[fact], F.col("html")
    at = F.position(rule["before"], html)
    rest = F.substr(html, at + F.length(rule["before"]))
    value = F.trim(F.substr(rest, F.lit(1), F.position(rule["after"], rest) - 1))
    return F.when((at > 0) & (F.position(rule["after"], rest) > 1) & ~value.contains("<") & (value != ""), value).alias(fact)


def read_facts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The columns of ``pages`` but html, and the ten facts as each page writes them; null where it doesn't state one.

    ``rules`` has at most one rule per shop_id and fact, and held if ``pages`` has that column.
    """
    keys = ["shop_id", "held"] if "held" in pages.columns else ["shop_id"]
    by_shop = rules.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("fact", F.struct("before", "after")))).alias("rules"))
    copies = by_shop.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = pages.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int"))
    kept = [c for c in pages.columns if c != "html"]
    return dealt.join(copies, [*keys, "part"], "left").select(*kept, *[_read_fact(c) for c in RECORD_FIELDS])


def held_back_report(pages: DataFrame, examples: DataFrame, rules: DataFrame) -> DataFrame:
    """shop_id, fact, examples and right: how many examples are read correctly by rules that were learned without them."""
    unread = pages.where("html IS NOT NULL").select("page_id", "shop_id", "html").join(examples.select("page_id"), "page_id", "left_semi").withColumn("held", _fold())
    found = read_facts(unread, rules.where("held IS NOT NULL")).drop("held")
    told = examples.select("page_id", *[F.col(c).alias(f"told_{c}") for c in RECORD_FIELDS])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("fact"), F.col(c).eqNullSafe(F.col(f"told_{c}")).alias("same")) for c in RECORD_FIELDS])).alias("pair")
    return found.join(told, "page_id").select("shop_id", pairs).groupBy("shop_id", "pair.fact").agg(
        F.count(F.lit(1)).alias("examples"), F.count_if("pair.same").alias("right"))


@dataclass
class Onboarding:
    """What the pages without example state, the saved rules, and how well held-back examples are read."""

    facts: DataFrame
    rules: DataFrame
    report: DataFrame


def onboard_shops(pages: DataFrame, examples: DataFrame, save_to: str) -> Onboarding:
    """Learn each shop's rules, save them and their measured quality below ``save_to``, and read all pages without example."""
    spark = pages.sparkSession
    learn_rules(pages, examples).write.parquet(f"{save_to}/rules")
    rules = spark.read.parquet(f"{save_to}/rules")
    held_back_report(pages, examples, rules).write.parquet(f"{save_to}/report")
    final = rules.where("held IS NULL").drop("held")
    unread = pages.join(examples.select("page_id"), "page_id", "left_anti").select("page_id", "shop_id", "url", "html")
    return Onboarding(read_facts(unread, final), final, spark.read.parquet(f"{save_to}/report"))
