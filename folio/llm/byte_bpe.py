"""Byte-level BPE: texts to token ids by a local rank file, and ids back to bytes."""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.rows import documents

#: The pattern that the rank files were made with; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space after a character that isn't white space always begins a match, so a text can be cut before it.
SAFE_BOUNDARY = re.compile(r"(?<=\S) ")
PART_CHARS = 1 << 18


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> list[str]:
    """The text cut at safe boundaries into parts of about ``size`` characters; one part if there are none."""
    found, begin = [], 0
    while len(text) - begin > size and (cut := SAFE_BOUNDARY.search(text, begin + size)):
        found.append(text[begin : cut.start()])
        begin = cut.start()
    return [*found, text[begin:]]


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    cut = parts(text)
    return encoding.encode_ordinary(text) if len(cut) == 1 else [x for part in cut for x in encoding.encode_ordinary(part)]


def _slices(batches, rows: int = 500):
    """The batches in slices of few rows, as ids take ten times the memory of their text while Python holds them."""
    return (batch.slice(begin, rows) for batch in batches for begin in range(0, len(batch), rows))


def _lists(column: pa.Array) -> list[list[int]]:
    """The id lists of an Arrow column; a null list is empty."""
    values, bounds = column.flatten().to_numpy().tolist(), column.offsets.to_numpy()
    bounds = (bounds - bounds[0]).tolist()
    return [values[a:b] for a, b in itertools.pairwise(bounds)]


def _with_vocabulary(df: DataFrame, path: str, pattern: str, each, schema: str) -> DataFrame:
    """``each(encoding, batch)`` for every Arrow batch; the rank file, under a megabyte or so, is read here and broadcast."""
    with open(path, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoding = _encoding(ranks.value, pattern)
        for batch in _slices(batches):
            yield each(encoding, batch)

    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id and ids (array of int) of every document, without special tokens.

    A null or empty text has no ids. Strings of special tokens are ordinary text.
    Other columns are ignored; repeated rows are encoded each.
    """
    def each(encoding, batch):
        ids = [encode_text(encoding, text or "") for text in batch["text"].to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        values = np.fromiter(itertools.chain.from_iterable(ids), np.int32, ends[-1])
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(ends, values)})

    return _with_vocabulary(docs.select(F.col("doc_id").cast("long"), "text"), ranks, pattern, each, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The rows of ``tokens`` with doc_id, ids and text: the bytes that the ids stand for, which may cut characters in two."""
    def each(encoding, batch):
        texts = [encoding.decode_bytes(ids) for ids in _lists(batch["ids"])]
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "text": pa.array(texts, pa.binary())})

    return _with_vocabulary(tokens.select("doc_id", "ids"), ranks, pattern, each, "doc_id long, ids array<int>, text binary")


def _digests(batches):
    """Per document the number of ids and the SHA-256 of the ids, written in decimal and joined by commas, and of the text."""
    names: list[str] = []
    for batch in _slices(batches):
        rows = _lists(batch["ids"])
        names.extend(map(str, range(len(names), 1 + max((max(ids) for ids in rows if ids), default=0))))
        joined = [",".join(map(names.__getitem__, ids)).encode() for ids in rows]
        yield pa.record_batch({
            "doc_id": batch["doc_id"],
            "n_tokens": pa.array(map(len, rows), pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in joined]),
            "decoded_sha256": pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in batch["text"]]),
        })


def round_trip_report(spark, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to, to compare encoders and to prove that nothing is lost."""
    ranks = rank_file()
    return decode(encode(documents(spark, root), ranks), ranks).mapInArrow(
        _digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
