"""The tree of shared beginnings of conversations, to encode or train on each beginning once.

Conversations are laid out in order of their turns, so that all that begin alike lie together.
Each task takes pieces of that order and peels them: from the greatest depth upwards it adds the
conversations that end there to the nodes that survive from below, cuts off the last turn and
merges what has become equal. So nodes are found and summed up in one pass. Only nodes on the
paths of a piece's first and last conversation can go on in another piece. These few are merged
afterwards, so that a beginning shared by any number of conversations never meets in one task.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.rows import joined_bytes
from folio.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Nodes of one piece. An edge node has a digest of its beginning (node), and its numbers cover only this piece and leave out
#: children that are edge nodes too. Any other node is complete; if its parent is an edge node, ``edge`` names the path that holds it.
PEELED = (
    "edge long, depth long, node binary, parent binary, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, words long, first_end long, ends string, on_edge boolean"
)
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (a 128-bit digest of role and text of each turn) and words (of each text)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    known = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("turn"))
    if conversations is not None:
        known = known.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    rows = known.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.words").alias("words"))


def _shared_turns(digests: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many turns each conversation shares with the one before it; -1 for the first."""
    shared = np.full(len(length), -1, np.int64)
    open_rows, depth = np.arange(1, len(length)), 0
    while len(open_rows):
        shared[open_rows] = depth
        open_rows = open_rows[(length[open_rows] > depth) & (length[open_rows - 1] > depth)]
        open_rows = open_rows[(digests[start[open_rows] + depth] == digests[start[open_rows - 1] + depth]).all(axis=1)]
        depth += 1
    return shared


def _prefix_keys(path: np.ndarray) -> list[bytes]:
    """The digest of every beginning of a path, the empty one first."""
    state, keys = hashlib.md5(usedforsecurity=False), []
    for turn in [b"", *map(bytes, path)]:
        state.update(turn)
        keys.append(state.digest())
    return keys


@dataclass
class Level:
    """The nodes of one depth, in order; ``rows`` has the first conversation of each, ``parent`` its place one level up."""

    rows: np.ndarray
    conv_id: np.ndarray
    n_convs: np.ndarray
    n_children: np.ndarray
    n_leaves: np.ndarray
    saved: np.ndarray
    words: np.ndarray
    edge: np.ndarray
    ends: dict[int, np.ndarray]
    parent: np.ndarray | None = None


def peel(ids: np.ndarray, start: np.ndarray, length: np.ndarray, digests: np.ndarray, words: np.ndarray) -> dict[int, Level]:
    """All nodes of conversations that are in order of path and id, from the greatest depth to the root.

    ``start`` and ``length`` say where each one's turns lie in ``digests`` and ``words``. Nodes on the
    path of the first or last conversation have edge 0 or 1 (others -1) and aren't counted in their parents.
    """
    shared = _shared_turns(digests, start, length)
    by_length = np.argsort(length, kind="stable")
    bounds = np.searchsorted(length[by_length], np.arange(length.max() + 2))
    levels: dict[int, Level] = {}
    alive = np.zeros(0, np.int64)  # first conversation of every node that survives from below
    for depth in range(int(length.max()), -1, -1):
        ended = by_length[bounds[depth] : bounds[depth + 1]]
        members = np.concatenate([alive, ended])
        order = np.argsort(members, kind="stable")
        opens = shared[members[order]] < depth
        first, place = np.flatnonzero(opens), np.empty(len(members), np.int64)
        place[order] = np.cumsum(opens) - 1
        below = levels.get(depth + 1)
        if below:
            below.parent = place[: len(alive)]
            whole = below.edge < 0
            given = [below.n_convs, whole, below.n_leaves * whole, below.saved * whole]
        else:
            given = [np.zeros(0, np.int64)] * 4
        own = [np.ones(len(ended), np.int64), *[np.zeros(len(ended), np.int64)] * 3]
        n_convs, n_children, n_leaves, saved = (
            np.add.reduceat(np.concatenate([a, b]).astype(np.int64)[order], first) for a, b in zip(given, own))
        smallest = np.minimum.reduceat(np.concatenate([below.conv_id if below else alive, ids[ended]])[order], first)
        alive = members[order][first]
        text = words[start[alive] + depth - 1].astype(np.int64) if depth else np.zeros(1, np.int64)
        edge = np.full(len(alive), -1)
        edge[-1] = 1 if length[-1] >= depth else edge[-1]
        edge[0] = 0 if length[0] >= depth else edge[0]
        whole = edge < 0
        n_leaves += whole & (n_children == 0)
        saved += whole * (n_convs - 1) * text
        at = place[len(members) - len(ended) :]
        ends = dict(zip(np.unique(at).tolist(), np.split(ids[ended], np.flatnonzero(np.diff(at)) + 1))) if len(ended) else {}
        levels[depth] = Level(alive, smallest, n_convs, n_children, n_leaves, saved, text, edge, ends)
    return levels


def _piece_rows(batch: pa.RecordBatch, piece: int):
    """The nodes of a piece as rows of ``PEELED``."""
    bounds = batch["path"].offsets.to_numpy().astype(np.int64)
    start, length = bounds[:-1] - bounds[0], np.diff(bounds)
    digests = joined_bytes(batch["path"].flatten())[0].copy().view(np.uint64).reshape(-1, 2)
    ids = batch["conv_id"].to_numpy()
    levels = peel(ids, start, length, digests, batch["words"].flatten().to_numpy())
    keys = [_prefix_keys(digests[start[row] : start[row] + length[row]]) for row in (0, -1)]
    for depth, level in levels.items():
        whole = np.flatnonzero(level.edge < 0)
        above = levels.get(depth - 1)
        if len(whole):
            parent = level.parent[whole]
            open_parent = above.edge[parent]
            yield {
                "edge": pa.array(2 * piece + open_parent, pa.int64(), mask=open_parent < 0),
                "conv_id": level.conv_id[whole], "depth": np.full(len(whole), depth),
                "parent_conv_id": pa.array(above.conv_id[parent], pa.int64(), mask=open_parent >= 0),
                "n_convs": level.n_convs[whole], "n_children": level.n_children[whole], "n_leaves": level.n_leaves[whole],
                "saved_tokens": level.saved[whole], "on_edge": np.zeros(len(whole), bool),
                "ends": [_sha256(",".join(map(str, level.ends[i].tolist()))) if i in level.ends else None for i in whole.tolist()],
            }
        for side in (0, 1):
            if len(keys[side]) <= depth:
                continue
            # Where both edges share a node, the second one names it with nothing to add.
            i = 0 if side == 0 else len(level.rows) - 1
            mine = int(level.edge[i] == side)
            ends = level.ends.get(i, ()) if mine else ()
            yield {
                "edge": [2 * piece + side], "depth": [depth], "node": [keys[side][depth]], "parent": [keys[side][depth - 1] if depth else None],
                "conv_id": level.conv_id[[i]], "n_convs": [int(level.n_convs[i]) * mine], "n_children": [int(level.n_children[i]) * mine],
                "n_leaves": [int(level.n_leaves[i]) * mine], "saved_tokens": [int(level.saved[i]) * mine], "words": [int(level.words[i])],
                "first_end": [int(ends[0]) if len(ends) else None], "ends": [",".join(map(str, ends.tolist())) if len(ends) else None], "on_edge": [True],
            }


def _peel_pieces(batches):
    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "boolean": pa.bool_()}[kind])
                        for name, kind in (column.split() for column in PEELED.split(", "))])
    for number, batch in enumerate(batches):
        if len(batch):
            for rows in _piece_rows(batch, (TaskContext.get().partitionId() << 32) + number):
                size = len(rows["depth"])
                yield pa.record_batch([pa.array(rows[f.name], f.type) if f.name in rows else pa.nulls(size, f.type) for f in schema], schema=schema)


def _digest_ends(batches):
    """One SHA-256 per node over the ids that end there; they arrive in order, so nothing is gathered."""
    node, state = None, None
    for batch in batches:
        for key, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if key == node:
                state.update(b"," + ends.encode())
                continue
            if state:
                yield pa.record_batch({"node": [node], "ends_sha256": [state.hexdigest()]})
            node, state = key, hashlib.sha256(ends.encode())
    if state:
        yield pa.record_batch({"node": [node], "ends_sha256": [state.hexdigest()]})


def _merge_edges(edges: DataFrame) -> DataFrame:
    """The nodes that lie on edges of pieces, with the numbers of all pieces and of their children on edges."""
    nodes = edges.groupBy("node").agg(
        F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("edge").alias("owner"), F.min("conv_id").alias("conv_id"),
        F.max("words").alias("words"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("more"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # A node's own part counts once, on the path of its owner; summed from the end of each path, it reaches all nodes above.
    own = nodes.select(
        "node", "owner", (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    upwards = Window.partitionBy("edge").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    paths = edges.select("edge", "depth", "node").join(own, "node")
    paths = paths.select("node", *[F.sum(F.when(F.col("edge") == F.col("owner"), F.col(c)).otherwise(0)).over(upwards).alias(c) for c in ("leaves", "saved")])
    totals = paths.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = edges.where("ends IS NOT NULL").select("node", "first_end", "ends")
    ends = ends.repartition("node").sortWithinPartitions("node", "first_end").mapInArrow(_digest_ends, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    conv_id is the smallest of the n_convs conversations that begin so, depth the number of turns
    and parent_conv_id the conv_id one turn up. n_leaves counts the childless nodes of the
    subtree, saved_tokens the words that needn't be read again if each node in it is read once, and
    ends_sha256 is the digest of the comma-joined ids of the conversations that end here.

    Turns are ordered by ``turn``, null first, then by role and text; a null role or text is empty.
    Conversations without turns count if ``conversations`` lists their conv_id. Rows without a
    conv_id belong to no conversation and are left out. Without conversations there are no rows.
    A task holds the turns of one conversation at once, at about 24 bytes each, but no text.
    """
    spark = turns.sparkSession
    folder = fresh_dir(spark, "conversation-trie")
    conversation_paths(turns, conversations).write.parquet(f"{folder}/paths")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = spark.read.parquet(f"{folder}/paths").repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    pieces.mapInArrow(_peel_pieces, PEELED).write.partitionBy("on_edge").parquet(f"{folder}/nodes")
    peeled = spark.read.schema(PEELED).parquet(f"{folder}/nodes")
    edges = peeled.where("on_edge")
    merged = _merge_edges(edges)
    known = edges.select("edge", F.col("depth") + 1, "node").toDF("edge", "depth", "node").join(merged.select("node", F.col("conv_id").alias("above")), "node")
    whole = peeled.where("NOT on_edge").withColumnRenamed("ends", "ends_sha256").join(known.drop("node"), ["edge", "depth"], "left")
    whole = whole.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    nodes = whole.select(*NODE_COLUMNS).unionByName(merged.select(*NODE_COLUMNS))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_sha256(""))))
