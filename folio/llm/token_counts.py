"""Token counts of documents, to plan how they fill a model's context, without keeping any token.

Texts go to the tokenizer in calls of about equal bytes, and a long text is cut where the
tokenizer would cut it anyway, so memory depends neither on the number of rows nor on their length.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.rows import documents, slices_by_bytes

CALL_BYTES = 1 << 20
PART_CHARS = 1 << 17
TOKEN_LIMIT = 512
#: Where byte-level BPE always begins a new token: at white space after another character, and, for languages
#: without spaces, at a sign outside ASCII after a letter or digit.
SAFE_BOUNDARY = re.compile(r"(?<=\S)\s|(?<=[^\W_])(?=[^\w\s\x00-\x7F])")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def splits_safely(definition: str) -> bool:
    """True if the tokenizer's own rules let a text be cut at the safe boundaries: byte-level words, nothing normalized or added."""
    rules = json.loads(definition)
    split = rules.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
    marks = rules.get("added_tokens") or []
    return plain and not rules.get("normalizer") and not any(
        mark["lstrip"] or mark["rstrip"] or mark["single_word"] or SAFE_BOUNDARY.search(mark["content"]) for mark in marks)


def cut(text: str, size: int) -> list[str]:
    """The text in parts of ``size`` characters or a little more, cut at safe boundaries."""
    found, begin = [], 0
    while len(text) - begin > size and (place := SAFE_BOUNDARY.search(text, begin + size)):
        found.append(text[begin : place.start()])
        begin = place.start()
    return [*found, text[begin:]]


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, splits_safely(definition)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT, part_chars: int = PART_CHARS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every document.

    ``tokenizer`` is the path of a tokenizer's JSON file, a few megabytes, which is broadcast. No
    begin, end or padding tokens are counted; a special token that is written out in a text counts
    as one. A null or empty text has no tokens. Repeated rows are counted each, other columns ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        encoder, cuttable = _tokenizer(definition.value)
        for batch in slices_by_bytes(batches, "text", CALL_BYTES):
            texts = pc.fill_null(batch["text"], "").to_pylist()
            pieces = [cut(text, part_chars) if cuttable else [text] for text in texts]
            totals = np.zeros(len(texts), np.int64)
            waiting, chars = [], 0
            for row, parts in enumerate(pieces):
                for part in parts:
                    waiting.append((row, part))
                    chars += len(part)
                    if chars >= CALL_BYTES:
                        _add_lengths(encoder, waiting, totals)
                        waiting, chars = [], 0
            _add_lengths(encoder, waiting, totals)
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": sizes, "n_tokens": pa.array(totals)})

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def _add_lengths(encoder, parts: list[tuple[int, str]], totals: np.ndarray) -> None:
    """Encode the parts in one call and add each one's number of tokens to its row."""
    for (row, _), found in zip(parts, encoder.encode_batch_fast([part for _, part in parts], add_special_tokens=False)):
        totals[row] += len(found)


def token_count_report(spark, root: str) -> DataFrame:
    """How many tokens every document has, and which exceed the limit."""
    return count_tokens(documents(spark, root), tokenizer_file())
