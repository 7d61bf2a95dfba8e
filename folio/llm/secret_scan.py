"""Secret scanning over file histories with a ledger of what has been scanned.

Every version of a file is addressed by the SHA-256 of its content. The ledger notes
for each content which rules, in which version, have seen it, and what they found. A
scan reads only contents that some rule hasn't seen yet, each once however many paths
and versions hold it, and joins the findings back to all of them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.rows import documents
from folio.session import fresh_dir

FINDINGS = "array<struct<start:int, rank:int, end:int, rule:string>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    A text is searched only if it holds one of ``words``, in lower case, where any are
    given. Raise ``version`` with every change, and old contents are scanned again.
    """

    name: str
    pattern: str
    least: int
    group: int = 0
    words: tuple[str, ...] = ()
    flags: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2,
         ("password", "passwd", "secret", "token", "apikey", "api_key"), re.IGNORECASE | re.ASCII),
    Rule("access", r"AKIA[A-Z0-9]+", 20, words=("akia",)),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1, words=("private key-----",)),
    Rule("bearer", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 1, words=("eyj",)),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 1, words=("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
)


def scan_text(text: str, rules: list[tuple[int, Rule]]) -> list[dict]:
    """Spans that the rules find, in characters, each rule's from left to right without overlaps."""
    lowered, found = text.lower(), []
    for rank, rule in rules:
        if not rule.words or any(word in lowered for word in rule.words):
            for match in re.finditer(rule.pattern, text, rule.flags):
                if len(match[rule.group]) >= rule.least:
                    found.append({"start": match.start(), "rank": rank, "end": match.end(), "rule": rule.name})
    return found


def _scan(rules: tuple[Rule, ...]):
    def scan(batches):
        for batch in batches:
            found = [
                scan_text(text or "", [(i, rule) for i, rule in enumerate(rules) if rule.key in missing])
                for text, missing in zip(batch["text"].to_pylist(), batch["missing"].to_pylist())
            ]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("rule", pa.string())]))
            yield pa.record_batch({"digest": batch["digest"], "scanned": batch["missing"], "found": pa.array(found, kind)})

    return scan


def _ledger(spark, path: str) -> DataFrame:
    """The ledger's entries; none if nothing has been written yet."""
    schema = f"digest binary, scanned array<string>, found {FINDINGS}"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def scan_history(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, key: str = "path") -> DataFrame:
    """Every row of ``versions`` (``key`` and text) with the secrets in its text: ``key``, digest and found.

    found holds start, end (exclusive), rule and its rank, by start, then rank. New scans
    are added to the folder ``ledger``. A null text is empty. Keys may repeat, as a file's
    versions do, and may be null. Findings of rules that are no longer given are left out.
    """
    spark = versions.sparkSession
    keys = F.array(*(F.lit(rule.key) for rule in rules))
    rows = versions.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    seen = _ledger(spark, ledger).select("digest", F.explode("scanned").alias("rule")).groupBy("digest").agg(F.collect_set("rule").alias("scanned"))
    unseen = (
        rows.groupBy("digest").agg(F.min("key").alias("key")).join(seen, "digest", "left")
        .select("key", "digest", F.array_except(keys, F.coalesce("scanned", F.array().cast("array<string>"))).alias("missing"))
        .where(F.size("missing") > 0)
    )
    same = (F.col("r.digest") == F.col("u.digest")) & F.col("r.key").eqNullSafe(F.col("u.key"))
    (
        rows.alias("r").join(unseen.alias("u"), same).select("r.digest", "text", "missing")
        .mapInArrow(_scan(rules), f"digest binary, scanned array<string>, found {FINDINGS}")
        .write.mode("append").parquet(ledger)
    )
    entries = _ledger(spark, ledger).select("digest", F.posexplode("scanned").alias("place", "rule"), "found")
    current = entries.where(F.col("rule").isin([rule.key for rule in rules]))
    own = F.filter("found", lambda x: x["rule"] == F.substring_index("rule", "@", 1))
    findings = (
        current.select("digest", F.explode(own).alias("span")).groupBy("digest")
        .agg(F.array_sort(F.collect_set("span")).alias("found"))
    )
    return (
        rows.select("key", "digest").join(findings, "digest", "left")
        .select(F.col("key").alias(key), "digest", F.coalesce("found", F.array().cast(FINDINGS)).alias("found"))
    )


def _written(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["rule"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_report(spark, root: str) -> DataFrame:
    """Secrets in each document, from a new ledger: counts of the three basic kinds, their digest, and all spans."""
    found = F.col("found")
    count = lambda name: F.size(F.filter(found, lambda x: x["rule"] == name)).cast("long").alias(f"n_{name}")
    basic = F.filter(found, lambda x: x["rule"].isin("assign", "access", "hex"))
    return scan_history(documents(spark, root), fresh_dir(spark, "secret-ledger"), key="doc_id").select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(_written(basic), 256).alias("base_sha256"), _written(found).alias("spans")
    )


def redact(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with every secret replaced by the name of its rule in brackets; n_chars is counted again.

    Overlapping findings become one gap, named after the first. Rows and columns stay as they are otherwise.
    """
    found = scan_history(docs, ledger, rules, key="doc_id").where(F.size("found") > 0).select("digest", "found").dropDuplicates(["digest"])
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    whole = F.col("doc.text")

    def cut(state, span):
        gap = F.concat(state["text"], whole.substr(state["at"] + 1, span["start"] - state["at"]), F.lit("["), span["rule"], F.lit("]"))
        return F.struct(
            F.when(span["start"] >= state["at"], gap).otherwise(state["text"]).alias("text"), F.greatest(span["end"], state["at"]).alias("at")
        )

    rest = lambda state: F.concat(state["text"], whole.substr(state["at"] + 1, F.length(whole)))
    text = F.when(F.col("found").isNotNull(), F.aggregate("found", start, cut, rest)).otherwise(whole)
    # The documents' own columns stay in a struct, as their names may clash with others here.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    rows = rows.join(found, "digest", "left").select("doc", text.alias("clean"), F.col("found").isNotNull().alias("changed"))
    new = {"text": F.col("clean"), "n_chars": F.when(F.col("changed"), F.length("clean").cast("long")).otherwise(F.col("doc.n_chars"))
           if "n_chars" in docs.columns else None}
    return rows.select(*(new.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns))
