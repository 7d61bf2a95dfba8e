"""The corpus pipeline, stage by stage."""

from itertools import product

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, sf0001)
    assert kept.columns == docs.columns
    judged = {(row.quality, row.left): row["count"] for row in labels.join(kept.selectExpr("doc_id", "true AS left"), "doc_id", "left").groupBy("quality", "left").count().collect()}
    assert judged[1, True] > 0.9 * (judged[1, True] + judged.get((1, None), 0))
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, sf0001)
    assert single.columns == docs.columns and single.count() >= docs.dropDuplicates(["text"]).count() * 0.9
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, sf0001).columns == docs.columns
    assert 0 < corpus_pipeline.run(spark, sf0001).count() <= docs.count()


def test_documents_without_an_id_stay_unless_they_repeat_others(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(200)) for name in ("red", "blue", "green", "grey")}
    near = texts["green"] + "!"
    rows = [(7, texts["red"]), (9, texts["red"]), (None, texts["red"]), (None, texts["blue"]), (None, texts["green"]), (None, texts["green"]),
            (None, near), (8, texts["grey"]), (8, texts["grey"])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    found = sorted((row.doc_id or 0, row.text.split("0")[0]) for row in kept)
    assert found == [(0, "blue"), (0, "green"), (7, "red"), (8, "grey"), (8, "grey")]


def test_rows_without_an_id_or_with_the_same_one_are_judged_each(spark, tmp_path):
    clean = " ".join(f"the word{i} and" for i in range(60))
    leak = " ".join(f"question{i}" for i in range(40))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, clean), (None, "bad " * 80), (None, leak), (5, clean + " five"), (5, leak), (6, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = [tuple(row) for row in corpus_pipeline.keep_good(spark, docs, "").collect()]
    assert (None, clean) in good and (5, clean + " five") in good and (None, "bad " * 80) not in good and (6, None) not in good
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(repr(row) for row in rows if row[1] != leak)


def test_documents_without_letters_are_judged(spark):
    numbers = " ".join(str(1000 + i) for i in range(40))
    words = ["".join(letters) for letters in product("bdfgk", "aeiou", "lmnrs", "t")]
    rows = [(i, " ".join(words[i : i + 60])) for i in range(50)] + [(100, numbers)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {*range(50)} <= {row.doc_id for row in corpus_pipeline.keep_good(spark, docs, "").collect()}
