"""Ranked search by words: the best documents of a corpus for every item of a query set.

The items' terms are few, so they are broadcast, and the documents are read in place, in
blocks. In a block, every document that could still reach an item's best ones gets a bitmap
of the item's terms that it holds. Documents with equal bitmaps form a group, whose score has
a common upper bound; groups are scored from the highest bound down, until no other group can
reach the best documents found. Each task keeps a few rows per item, and only those are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.rows import documents, joined_bytes, slices_by_bytes, total_bytes, utf8
from folio.sources.tables import read_table

#: Bytes of text in a block of documents, and of item text that is broadcast for one pass over the documents.
BLOCK_BYTES = 8 << 20
ITEM_BYTES = 32 << 20
BEST = 10
#: A term's weight is 1000 * ln(...), and its count in a document saturates: 1000 * tf against 8 * (10 + 90 * length / mean length).
WEIGHT_SCALE, COUNT_SCALE, SATURATION = 1000, 1_000_000_000, 8

#: Bytes of terms in lower case; zero for all others, which separate terms: ASCII characters but letters and digits.
TERM_BYTES = np.arange(256, dtype=np.uint8)
TERM_BYTES[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else 0 for c in range(128)]


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts (UTF-8 bytes) in order, and the number of terms of each text."""
    data, bounds = joined_bytes(texts)
    low = TERM_BYTES[data]
    inside = low != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]  # texts lie end to end, but terms don't cross them
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    offsets = np.concatenate([[0], np.cumsum(last - first + 1)]).astype(np.int32)
    terms = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(low[inside])])
    return terms, np.diff(np.searchsorted(first, bounds))


def _postings(terms: pa.Array, sizes: np.ndarray, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term, document and count of every vocabulary term in every document, in order of term, then document."""
    found = pc.fill_null(pc.index_in(terms, value_set=vocabulary), -1).to_numpy().astype(np.int64)
    docs = np.repeat(np.arange(len(sizes)), sizes)
    keys, counts = np.unique((found * len(sizes) + docs)[found >= 0], return_counts=True)
    return keys // max(len(sizes), 1), keys % max(len(sizes), 1), counts


def corpus_statistics(docs: DataFrame, vocabulary: pa.Array) -> tuple[int, int, np.ndarray]:
    """Over all documents: how many have a term, how many terms they have, and in how many each vocabulary term occurs."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        totals, holders = np.zeros(2, np.int64), np.zeros(len(known.value), np.int64)
        for batch in slices_by_bytes(batches, "text", BLOCK_BYTES):
            terms, sizes = split_terms(batch["text"])
            holders += np.bincount(_postings(terms, sizes, known.value)[0], minlength=len(holders))
            totals += [np.count_nonzero(sizes), sizes.sum()]
        seen = np.flatnonzero(holders)
        yield pa.record_batch({"term": pa.array(np.concatenate([[-2, -1], seen])), "n": pa.array(np.concatenate([totals, holders[seen]]))})

    rows = docs.select(utf8("text").alias("text")).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = dict(rows.collect())  # one row per vocabulary term at most
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(i, 0) for i in range(len(vocabulary))], np.int64)


@dataclass
class Block:
    """Postings of the item terms in some documents: ``docs`` and ``scores`` of term t lie from ``start[t]`` to ``start[t + 1]``."""

    ids: np.ndarray
    docs: np.ndarray
    scores: np.ndarray
    start: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, vocabulary: pa.Array, weights: np.ndarray, n_docs: int, n_terms: int) -> Block:
        terms, sizes = split_terms(batch["text"])
        term, doc, count = _postings(terms, sizes, vocabulary)
        # Python integers, as the product exceeds 64 bits for long documents of a large corpus.
        length = np.array([10 + 90 * size * n_docs // n_terms for size in sizes.tolist()], np.int64)
        scores = weights[term] * (COUNT_SCALE * count // (1000 * count + SATURATION * length[doc]))
        start = np.searchsorted(term, np.arange(len(vocabulary) + 1))
        highest = np.zeros(len(vocabulary), np.int64)
        np.maximum.at(highest, term, scores)
        return cls(batch["doc_id"].to_numpy(zero_copy_only=False), doc, scores, start, highest)

    def search(self, terms: np.ndarray, floor: int, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them all that are among the ``best`` highest of the block and reach ``floor``."""
        terms = terms[np.argsort(-self.highest[terms], kind="stable")]
        highest = self.highest[terms]
        rest = np.cumsum(highest[::-1])[::-1]  # what a term and all after it can add up to
        needed = terms[rest >= max(floor, 1)]  # a document with none of these can't reach the floor
        lists = [self.docs[self.start[t] : self.start[t + 1]] for t in needed]
        docs = np.unique(np.concatenate(lists)) if lists else np.zeros(0, np.int64)
        if not len(docs):
            return docs, docs
        place, held = np.zeros((len(terms), len(docs)), np.int64), np.zeros((len(terms), len(docs)), bool)
        for row, t in enumerate(terms):
            holders = self.docs[self.start[t] : self.start[t + 1]]
            if len(holders):
                at = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
                place[row], held[row] = self.start[t] + at, holders[at] == docs
        bitmaps = np.ascontiguousarray(np.packbits(held, axis=0).T)
        _, example, group = np.unique(bitmaps.view(f"V{bitmaps.shape[1]}").ravel(), return_index=True, return_inverse=True)
        bound = highest @ held[:, example]
        order = np.argsort(-bound, kind="stable")
        members = np.argsort(np.argsort(order)[group], kind="stable")  # documents by their group's bound
        ends = np.cumsum(np.bincount(group, minlength=len(order))[order])
        scores, done, groups = np.zeros(0, np.int64), 0, 0
        while groups < len(order) and bound[order[groups]] >= max(floor, 1):
            groups = min(max(2 * groups, int(np.searchsorted(ends, best)) + 1), len(order))  # twice as many each time
            more = members[done : ends[groups - 1]]
            scores = np.concatenate([scores, np.where(held[:, more], self.scores[place[:, more]], 0).sum(axis=0)])
            done = int(ends[groups - 1])
            if done >= best:
                floor = max(floor, int(np.partition(scores, -best)[-best]))
        return docs[members[:done]], scores


def _best(docs: np.ndarray, scores: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:best]
    return docs[order], scores[order]


def _search(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """The search for items whose texts fit into a broadcast together."""
    spark = docs.sparkSession
    rows = items.select("item_id", utf8("text").alias("text")).toArrow()
    terms, sizes = split_terms(rows["text"])
    coded = terms.dictionary_encode()
    vocabulary, codes = coded.dictionary, coded.indices.to_numpy()
    owners: dict = {}  # rows that repeat an item_id are one item
    for item, part in zip(rows["item_id"].to_pylist(), np.split(codes, np.cumsum(sizes)[:-1])):
        owners.setdefault(item, []).append(part)
    ids, wanted = list(owners), [np.unique(np.concatenate(parts)) for parts in owners.values()]
    n_docs, n_terms, holders = corpus_statistics(docs, vocabulary)
    weights = np.array([math.floor(WEIGHT_SCALE * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((vocabulary, weights, wanted))

    def search(batches):
        vocabulary, weights, wanted = shared.value
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for batch in slices_by_bytes(batches, "text", BLOCK_BYTES) if n_terms else ():
            block = Block.of(batch, vocabulary, weights, n_docs, n_terms)
            for item, terms in enumerate(wanted):
                docs, scores = found[item]
                floor = int(scores[-1]) if len(scores) == best else 1
                at, more = block.search(terms, floor, best)
                good = more >= floor
                found[item] = _best(np.concatenate([docs, block.ids[at[good]]]), np.concatenate([scores, more[good]]), best)
        counts = [len(docs) for docs, _ in found]
        yield pa.record_batch({
            "item": pa.array(np.repeat(np.arange(len(found)), counts)),
            "doc_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(docs for docs, _ in found)])),
            "score": pa.array(np.concatenate([np.zeros(0, np.int64), *(scores for _, scores in found)])),
        })

    named = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    hits = named.mapInArrow(search, "item long, doc_id long, score long")
    names = spark.createDataFrame([*enumerate(ids)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """item_id, rank, doc_id and score of the ``best`` documents for every item, by weighted shared terms.

    Terms are runs of letters and digits, all characters outside ASCII included; only A-Z are
    lower-cased. Rare terms weigh more, repeats count less each time, and long documents need more
    of them. Only scores above zero count; equal scores rank by doc_id. Items that share an item_id,
    or have none, are one item. Documents without text match nothing; those without a doc_id are
    counted in the statistics but can't be returned. Rows that repeat a document are ranked each.
    Every ``item_bytes`` of item text take one more pass over the documents.
    """
    passes = max(1, math.ceil(total_bytes(items) / item_bytes))
    parts = [items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i) for i in range(passes)]
    found = [_search(docs, part, best) for part in parts]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def search_report(spark, root: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return search_documents(documents(spark, root), read_table(spark, root, "benchmark"))
