"""Groups of near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most ``radius`` bits are equal in one of ``radius`` + 1
blocks of their bits. Each block value is a shard with a BK-tree of its own: the
children of a node are keyed by their Hamming distance to it, and a search follows
only edges within the radius. The trees stay with the tasks that build them: a
broadcast would grow with the corpus. Links become groups by repeated contraction.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.rows import documents
from folio.session import fresh_dir


def fingerprint(text: str | None, length: int = 3) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the hashes of its shingles of ``length`` words.

    ASCII letters are lower-cased, words are what ASCII white space separates, and a
    text of fewer words is one shingle; without words the result is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    first = min(length, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(begins.tolist(), ends[first:].tolist())], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, length: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every document."""
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(text, length) for text in batch["text"].to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


class BKTree:
    """Fingerprints under their Hamming distance."""

    def __init__(self):
        self.root = None

    def link(self, value: int, node: int, radius: int) -> list[int]:
        """Add a fingerprint with its node; return the nodes of earlier ones within ``radius`` bits."""
        if self.root is None:
            self.root = (value, node, {})
            return []
        near, stack = [], [self.root]
        while stack:
            other, number, children = stack.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                near.append(number)
            if children:
                stack.extend(children[d] for d in range(distance - radius, distance + radius + 1) if d in children)
        other, _, children = self.root
        while (distance := (value ^ other).bit_count()) in children:
            other, _, children = children[distance]
        children[distance] = (value, node, {})
        return near


def _root(parents: dict[int, int], node: int) -> int:
    while (parent := parents.get(node, node)) != node:
        parents[node] = parents.get(parent, parent)
        node = parent
    return node


def _links(radius: int):
    """Links of every shard: each node that has a near one, with the smallest node of its group in the shard."""
    def links(batches):
        current, tree, parents = None, BKTree(), {}
        for batch in batches:
            found = []
            columns = (batch[name].to_numpy().tolist() for name in ("shard", "fingerprint", "node"))
            for shard, value, node in zip(*columns):
                if shard != current:
                    found.extend((x, _root(parents, x)) for x in parents)
                    current, tree, parents = shard, BKTree(), {}
                for near in tree.link(value & (2**64 - 1), node, radius):
                    a, b = sorted((_root(parents, node), _root(parents, near)))
                    parents[b] = parents[a] = a
            yield _pairs(found)
        yield _pairs([(x, _root(parents, x)) for x in parents])

    return links


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array([pair for pair in found if pair[0] != pair[1]], np.int64).reshape(-1, 2)
    return pa.record_batch({"node": pairs[:, 0].copy(), "low": pairs[:, 1].copy()})


def connected(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node that it is linked to over any number of edges (node, low).

    Each step links all neighbours of a node to the smallest of them, first the larger
    ones, then the smaller ones, until nothing changes. Every step is saved in the
    shared folder, so a lost executor costs one step at most.
    """
    spark, previous = edges.sparkSession, None
    while True:
        path = fresh_dir(spark, "components")
        edges.distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
        if state == previous or not state[0]:
            return edges.withColumnRenamed("low", "component")
        previous = state
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("lowest"))
        larger = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        larger = larger.where("node != low").distinct()
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        edges = (
            larger.join(lowest, "node").select(F.explode(F.array("node", "low")).alias("node"), F.col("lowest").alias("low"))
            .where("node != low")
        )


def near_duplicates(docs: DataFrame, length: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the smallest doc_id reachable over links of at most ``radius`` bits.

    Documents of one fingerprint are folded before they are compared. Texts that are
    null or have no word have the fingerprint zero and link like others. A row without
    doc_id names no component, but gets that of its fingerprint, or null.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "fingerprints")
    fingerprints(docs, length).write.parquet(path)
    prints = spark.read.parquet(path)
    nodes = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    blocks = [
        F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) * (radius + 1) + i
        for i, (a, b) in enumerate(itertools.pairwise(cuts))
    ]
    edges = (
        nodes.select("fingerprint", "node", F.explode(F.array(*blocks)).alias("shard"))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard").sortWithinPartitions("shard")
        .mapInArrow(_links(radius), "node long, low long")
    )
    groups = nodes.join(connected(edges), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark, root: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    return near_duplicates(documents(spark, root)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
