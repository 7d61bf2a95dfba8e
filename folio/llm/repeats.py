"""Removal of byte strings that an earlier document already holds.

A string of ``width`` bytes is repeated if it also begins in a document with a
smaller id. Every byte covered by a repeated string is removed.

The corpus is split into shards of whole documents. Equal strings hold the same
anchor, the smallest hash of the 16-byte pieces in them, so a string whose anchor
occurs in one document only cannot repeat:

1. Each shard publishes its sorted distinct anchors, 32 bits each. The runs of all
   shards are merged by binary search, and each shard learns which of its anchors
   other shards hold too.
2. Each shard sorts the suffixes of the text around anchors that two of its documents
   hold (Larsson-Sadakane) and takes their common prefixes (Kasai). Suffixes that share
   ``width`` bytes are one string; all but its first document lose it at once. Only
   first occurrences go on, so copies within a shard are folded before any shuffle.
3. First occurrences of all shards meet by anchor, where the earliest document wins.

Text is shuffled once by shard. What else moves is a few bits to a few bytes for a
byte of repeated text. No step gathers the copies of a string: each shard sends one.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.rows import documents, joined_bytes, total_bytes, utf8
from folio.llm.suffix_array import common_prefixes, suffix_order, words_at

GRAM = 16
RUNS = "shard int, first binary, last binary"


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes ^ (hashes >> np.uint64(31))
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(32))


class Shard:
    """The documents of one shard end to end, in order of their ids, and its strings grouped in runs.

    A run is a row of consecutive string starts in one document with the same anchor.
    """

    def __init__(self, table: pa.Table, width: int, bits: int):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        self.text, self.bounds = joined_bytes(table["text"])
        size = len(self.text)
        hashes = words_at(self.text, size)
        ahead = np.zeros(size, np.uint64)
        ahead[: max(0, size - 8)] = hashes[8:]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        hashes += ahead * np.uint64(0xC2B2AE3D27D4EB4F)
        hashes = _mixed(hashes)
        span, done = width - GRAM + 1, 1
        while done < span:  # the smallest hash of the span from each position on
            step = min(done, span - done)
            np.minimum(hashes[: max(0, size - step)], hashes[step:], out=hashes[: max(0, size - step)])
            done += step
        whole = np.zeros(size + 1, np.int32)  # starts from which width bytes fit into the document
        lengths = np.diff(self.bounds)
        fits = lengths >= width
        np.add.at(whole, self.bounds[:-1][fits], 1)
        np.add.at(whole, self.bounds[1:][fits] - width + 1, -1)
        self.whole = np.cumsum(whole[:-1]) > 0
        breaks = np.ones(size, bool)
        breaks[1:] = (hashes[1:] != hashes[:-1]) | ~self.whole[:-1]
        self.start = np.flatnonzero(breaks & self.whole)
        ends = np.flatnonzero(self.whole & np.append((breaks | ~self.whole)[1:], True)) + 1
        self.count = ends - self.start
        self.anchor = _mixed(hashes[self.start]) >> np.uint64(32 - bits)
        self.doc = np.searchsorted(self.bounds, self.start, side="right") - 1

    def pick(self, runs: np.ndarray) -> np.ndarray:
        """For every position, whether a string of the chosen runs begins there."""
        marks = np.zeros(len(self.text) + 1, np.int32)
        np.add.at(marks, self.start[runs], 1)
        np.add.at(marks, self.start[runs] + self.count[runs], -1)
        return np.cumsum(marks[:-1]) > 0


def _stretches(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of true values."""
    edge = np.diff(np.concatenate([[0], chosen.view(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def _publish(bits: int, width: int):
    def publish(table: pa.Table) -> pa.Table:
        anchors = np.unique(Shard(table, width, bits).anchor)
        cuts = np.searchsorted(anchors, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
        full = np.flatnonzero(np.diff(cuts))
        low = anchors.astype(np.uint32)
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "shard": pa.array(np.full(len(full), table["shard"][0].as_py()), pa.int32()),
            "anchors": pa.array([low[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
        })

    return publish


def _merge_anchors(table: pa.Table) -> pa.Table:
    runs = [np.frombuffer(run.as_buffer(), np.uint32) for run in table["anchors"]]
    merged = np.sort(np.concatenate(runs))
    held = [np.searchsorted(merged, run, "right") - np.searchsorted(merged, run, "left") > 1 for run in runs]
    return pa.table({
        "shard": table["shard"],
        "bucket": table["bucket"],
        "held": pa.array([np.packbits(flags).tobytes() for flags in held], pa.binary()),
    })


def _local(bits: int, width: int, buckets: int):
    schema = pa.schema([("shard", pa.int32()), ("first", pa.binary()), ("last", pa.binary()), ("bucket", pa.int32()),
                        ("docs", pa.binary()), ("starts", pa.binary()), ("counts", pa.binary()), ("text", pa.binary())])

    def local(texts: pa.Table, replies: pa.Table) -> pa.Table:
        if not texts.num_rows or not replies.num_rows:
            return schema.empty_table()
        shard = Shard(texts, width, bits)
        number = texts["shard"][0].as_py()
        anchors, place = np.unique(shard.anchor, return_inverse=True)
        elsewhere = np.zeros(len(anchors), bool)
        for bucket, held in zip(replies["bucket"].to_pylist(), replies["held"].to_pylist()):
            begin, end = np.searchsorted(anchors, np.array([bucket, bucket + 1], np.uint64) << np.uint64(32))
            elsewhere[begin:end] = np.unpackbits(np.frombuffer(held, np.uint8), count=end - begin)
        low = np.full(len(anchors), len(shard.ids))
        high = np.zeros(len(anchors), np.int64)
        np.minimum.at(low, place, shard.doc)
        np.maximum.at(high, place, shard.doc)
        chosen = shard.pick((low != high)[place])  # a string in two documents here has its anchor in both
        # The text under the chosen strings, end to end; a chosen string stays in one piece.
        covered = np.zeros(len(chosen) + 1, np.int32)
        first, last = _stretches(chosen)
        np.add.at(covered, first, 1)
        np.add.at(covered, last + width, -1)
        origin = np.flatnonzero(np.cumsum(covered[:-1]))
        text = shard.text[origin]
        order = suffix_order(text, width)
        group = np.cumsum(common_prefixes(text, order) < width)
        begins = chosen[origin][order]
        order, group = origin[order[begins]], group[begins]
        repeated = np.zeros(len(chosen), bool)
        if len(order):
            owner = shard.ids[np.searchsorted(shard.bounds, order, side="right") - 1]
            heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            earliest = np.repeat(np.minimum.reduceat(owner, heads), np.diff(np.append(heads, len(group))))
            repeated[order] = owner > earliest
        first, last = _stretches(repeated)
        # First occurrences under anchors that other shards hold, cut into runs of one anchor.
        fresh = shard.pick(elsewhere[place]) & ~repeated
        breaks = np.zeros(len(fresh), bool)
        breaks[shard.start] = True
        starts = np.flatnonzero(fresh & (breaks | ~np.concatenate([[False], fresh[:-1]])))
        ends = np.flatnonzero(fresh & np.append((breaks | ~fresh)[1:], True)) + 1
        run = np.searchsorted(shard.start, starts, side="right") - 1
        bucket = (shard.anchor[run] % np.uint64(buckets)).astype(np.int64)
        rows = [{"shard": number, "bucket": -1 - number, "first": first.tobytes(), "last": last.tobytes()}] if len(first) else []
        by_bucket = np.argsort(bucket, kind="stable")
        for part in np.split(by_bucket, np.flatnonzero(np.diff(bucket[by_bucket])) + 1) if len(by_bucket) else []:
            lengths = ends[part] - starts[part] + width - 1
            at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(starts[part], lengths)
            rows.append({
                "shard": number, "bucket": int(bucket[part[0]]), "docs": shard.ids[shard.doc[run[part]]].tobytes(),
                "starts": starts[part].tobytes(), "counts": (ends - starts)[part].tobytes(), "text": shard.text[at].tobytes(),
            })
        return pa.Table.from_pylist(rows, schema)

    return local


def _equal_strings(text: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal strings together, and whether each differs from the one before it.

    Strings are sorted by a hash and compared byte for byte with the first of
    their hash; should two different ones share a hash, another hash is tried.
    """
    words = words_at(text, len(text))
    parts = [*range(0, width - 7, 8), width - 8]
    for seed in itertools.count(1):
        hashes = np.full(len(starts), seed, np.uint64)
        for part in parts:
            hashes = _mixed(hashes ^ words[starts + part])
        order = np.argsort(hashes)
        hashes = hashes[order]
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        at = starts[order]
        head = at[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))][~new]
        at = at[~new]
        if all((words[at + part] == words[head + part]).all() for part in parts):
            return order, new


def _merge_strings(width: int):
    def merge(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:  # what a shard has found by itself
            return table.select(["shard", "first", "last"])
        column = lambda name: np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table[name]])
        text, _ = joined_bytes(table["text"])
        docs, starts, counts = column("docs"), column("starts"), column("counts")
        shards = np.repeat(table["shard"].to_numpy(), [len(x.as_buffer()) // 8 for x in table["docs"]])
        run = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        lengths = counts + width - 1
        order, new = _equal_strings(text, (np.cumsum(lengths) - lengths)[run] + within, width)
        heads = np.flatnonzero(new)
        earliest = np.repeat(np.minimum.reduceat(docs[run[order]], heads), np.diff(np.append(heads, len(order))))
        repeated = np.zeros(len(run), bool)
        repeated[order] = docs[run[order]] > earliest
        run, within = run[repeated], within[repeated]
        where, shards = starts[run] + within, shards[run]
        rows = []
        for shard in np.unique(shards):
            own = np.sort(where[shards == shard])
            gaps = np.flatnonzero(np.diff(own) != 1)
            rows.append({"shard": int(shard), "first": own[np.concatenate([[0], gaps + 1])].tobytes(),
                         "last": own[np.append(gaps, len(own) - 1)].tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([("shard", pa.int32()), ("first", pa.binary()), ("last", pa.binary())]))

    return merge


def _remove(width: int):
    def remove(texts: pa.Table, runs: pa.Table) -> pa.Table:
        texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        text, bounds = joined_bytes(texts["text"])
        marks = np.zeros(len(text) + 1, np.int32)
        for first, last in zip(runs["first"], runs["last"]):
            np.add.at(marks, np.frombuffer(first.as_buffer(), np.int64), 1)
            np.add.at(marks, np.frombuffer(last.as_buffer(), np.int64) + width, -1)
        gone = np.cumsum(marks[:-1]) > 0
        edges = np.diff(np.concatenate([[0], gone.view(np.int8)]))
        edges[bounds[:-1][bounds[:-1] < len(text)]] = gone[bounds[:-1][bounds[:-1] < len(text)]]  # a span ends with its document
        begins = np.concatenate([[0], np.cumsum(edges == 1)])
        kept = np.concatenate([[0], np.cumsum(~gone)])
        left = text[~gone]
        offsets = kept[bounds].astype(np.int32)
        return pa.table({
            "doc_id": texts["doc_id"],
            "n_bytes": pa.array(np.diff(bounds), pa.int64()),
            "n_removed": pa.array(np.diff(bounds) - np.diff(offsets), pa.int64()),
            "n_spans": pa.array(begins[bounds[1:]] - begins[bounds[:-1]], pa.int64()),
            "kept": pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(left)]),
        })

    return remove


def remove_repeats(docs: DataFrame, width: int = 50, shard_bytes: int = 4 << 20) -> DataFrame:
    """Every document with the bytes left after repeated strings of ``width`` bytes are removed.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed stretches) and kept
    (binary). A null text is empty. Rows with the same id, and rows without one, do
    not remove each other's text; rows without an id count as the earliest. Texts
    shorter than ``width`` stay whole. Other columns of ``docs`` are ignored.
    ``shard_bytes`` bounds the text a task holds at a time, but for longer documents.
    """
    if width < GRAM:
        raise ValueError(f"width is {width}; the least is {GRAM}")
    shards = -(-max(1, total_bytes(docs)) // shard_bytes)
    bits = max(0, shards - 1).bit_length() // 2 + 2
    texts = docs.select(
        F.col("doc_id").cast("long"), utf8("text").alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"),
    )
    held = (
        texts.groupBy("shard").applyInArrow(_publish(bits, width), "bucket int, shard int, anchors binary")
        .groupBy("bucket").applyInArrow(_merge_anchors, "shard int, bucket int, held binary")
    )
    # One plan for all steps, in which the shuffled texts are read three times.
    repeated = (
        texts.groupBy("shard").cogroup(held.groupBy("shard"))
        .applyInArrow(_local(bits, width, 2 * shards), f"{RUNS}, bucket int, docs binary, starts binary, counts binary, text binary")
        .groupBy("bucket").applyInArrow(_merge_strings(width), RUNS)
    )
    return (
        texts.groupBy("shard").cogroup(repeated.groupBy("shard"))
        .applyInArrow(_remove(width), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def repeated_text_report(spark, root: str) -> DataFrame:
    """What 50-byte deduplication removes from each document of the corpus, with a digest of what is left."""
    return remove_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
