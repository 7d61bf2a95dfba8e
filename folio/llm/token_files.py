"""Token ids in ORC files: written in order of document id, read in parallel by stripe.

ORC packs runs and small ranges of integers, keeps smallest and largest document
id for every stripe and every few thousand rows, and Bloom filters on the ids, so
that a reader that wants a few documents skips all other stripes.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.rows import documents
from folio.session import fresh_dir

END_ID = 2
CACHED_WORDS = 2_000_000


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts by a tokenizer that never joins what white space separates, each distinct word once.

    The ids of words met so far stay in flat arrays, about 30 bytes a word; they are dropped when there are too many.
    """

    #: Set between words, so that one call encodes many of them: a character that is one token and hardly ever occurs.
    MARK = "\x01"

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.mark = self._ids([self.MARK])[0]
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: pa.Array) -> None:
        marked = pc.match_substring(words, self.MARK) if len(self.mark) == 1 else pa.array([True] * len(words))
        plain, rest = words.filter(pc.invert(marked)), words.filter(marked)
        texts = plain.to_pylist()
        between = f" {self.MARK} "
        rows = self._ids([between.join([*texts[i : i + 200], ""]) for i in range(0, len(texts), 200)])
        ids = np.fromiter(itertools.chain.from_iterable(rows), np.int32)
        ends = np.flatnonzero(ids == self.mark[0])
        one_by_one = self._ids(rest.to_pylist())
        self.words = pa.concat_arrays([self.words, plain, rest])
        self.sizes = np.concatenate([self.sizes, np.diff(ends, prepend=-1) - 1, np.array([*map(len, one_by_one)], np.int64)])
        self.ids = np.concatenate([self.ids, np.delete(ids, ends), np.array([*itertools.chain(*one_by_one)], np.int32)])

    def __call__(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """A list of ids for every text, with ``end_id`` last."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        if len(self.words) > CACHED_WORDS:
            self._forget()
        self._learn(words.dictionary.filter(pc.invert(pc.is_in(words.dictionary, value_set=self.words))))
        place = pc.index_in(words.dictionary, value_set=self.words).to_numpy()
        sizes, flat = np.append(self.sizes, 1), np.append(self.ids, np.int32(end_id))  # the end counts as one more word
        bounds = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
        code = np.insert(place[words.indices.to_numpy()].astype(np.int64), bounds[1:], len(self.sizes))
        count = sizes[code]
        ends = np.cumsum(count)
        first = (np.cumsum(sizes) - sizes)[code]
        values = flat[np.arange(count.sum()) + np.repeat(first - ends + count, count)]
        offsets = np.concatenate([[0], ends[bounds[1:] + np.arange(len(texts))]]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, values)


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


STORED = "doc_id long, part int, place long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every document and write doc_id, part, place and ids to ``path`` as ORC.

    Files, and rows in them, follow ascending doc_id; part numbers the files, and place the rows of a file. The
    tokenizer must split at white space. A null text has the end id only.
    Documents with the same id, or none (first), are kept each.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        encoder, place = _encoder(definition.value), 0
        for batch in batches:
            places = pa.array(np.arange(place, place + len(batch)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "part": batch["part"], "place": places, "ids": encoder(batch["text"], end_id)})
            place += len(batch)

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(encode, STORED)
        .write.option("orc.compress", "ZSTD").option("orc.row.index.stride", 5000)
        .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01)
        .orc(path)
    )


def read_token_files(spark, path: str) -> DataFrame:
    """doc_id, part, place and ids as written; filters on doc_id skip files, stripes and row groups by their statistics."""
    return spark.read.schema(STORED).orc(path)


def _checksums(batches):
    for batch in batches:
        ids, values = batch["ids"], batch["ids"].values.to_numpy().astype("<u4", copy=False)
        bounds = ids.offsets.to_numpy()
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "part": batch["part"], "place": batch["place"],
            "n_tokens": pa.array(np.diff(bounds), pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(values[a:b]) for a, b in itertools.pairwise(bounds)], pa.int64()),
        })


def token_index(tokens: DataFrame) -> DataFrame:
    """Per document its place in the whole row of ids (start), its number of ids and their CRC-32.

    Each file sums up its own documents; only the totals of the files are added up in one place.
    """
    rows = tokens.mapInArrow(_checksums, "doc_id long, part int, place long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    totals = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(totals, "part").select(
        "doc_id", (F.col("base") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_report(spark, root: str) -> DataFrame:
    """The corpus as token files, read back: where each document's ids lie and their checksum."""
    path = fresh_dir(spark, "token-files")
    write_token_files(documents(spark, root), path, tokenizer_file())
    return token_index(read_token_files(spark, path))
