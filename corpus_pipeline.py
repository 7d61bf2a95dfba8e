"""From raw documents to token counts: the stages that prepare a corpus for training.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. ``run``
saves the result of every stage in the shared folder and reads it back for the next.
All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.byte_bpe import encode, rank_file
from folio.llm.contamination import contaminated
from folio.llm.quality import judge
from folio.llm.secret_scan import redact
from folio.llm.simhash import near_duplicates
from folio.session import fresh_dir
from folio.sources.tables import read_table


def rows_named(docs: DataFrame, verdicts: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` with (left_semi) or without (left_anti) a row in ``verdicts``, by id and text; ids may be null or repeated."""
    named = verdicts.select(F.col("doc_id").alias("named_id"), "text_hash").distinct()
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("named_id")) & (F.xxhash64(docs["text"]) == named["text_hash"])
    return docs.join(named, same, how)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules accept, judged row by row."""
    return rows_named(docs, judge(docs).where("kept"), "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; rows that repeat an id are one document.

    Of rows without an id, only those stay that resemble no document with one, and one of
    each group of them. They are compared under ids made from their texts, from 2^62 on.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    single = docs.where("doc_id IS NOT NULL").unionByName(docs.where("doc_id IS NULL").dropDuplicates(["text"]))
    rows = single.withColumn("group_key", F.coalesce(F.col("doc_id").cast("long"), made))
    groups = near_duplicates(rows.select(F.col("group_key").alias("doc_id"), "text"))
    others = groups.where("component_id != doc_id").select(F.col("doc_id").alias("group_key")).distinct()
    return rows.join(others, "group_key", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't hold most of a benchmark item, judged row by row."""
    return rows_named(docs, contaminated(docs, read_table(spark, root, "benchmark")), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by the names of their kinds."""
    return redact(docs, fresh_dir(spark, "secret-ledger"))


def count_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, ids and n_tokens of every document."""
    return encode(docs, rank_file()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("token encoding", count_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents that pass the stages."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "pipeline")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
