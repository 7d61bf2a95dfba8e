"""Benchmark decontamination by greedy string tiling.

A document is compared with a test item if they share a seed, a row of ``least``
words. Tiles are then marked in both, longest first and without overlap, where both
hold the same words; running Karp-Rabin hashes find them. The share of the item under
tiles is its coverage. It doesn't depend on the order of the tiles, so passages that
were reordered are caught too.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.sources.tables import read_table
from folio.llm.rows import documents

NO_WORD = r"[^\pL\pN_]+"
#: Letters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
BASE = np.array([0x9E3779B97F4A7C15], np.uint64)  # an array, as its products wrap around
FOUND = "doc_id long, item_id long, coverage double, n_tiles int, longest int, text_hash long"


def running_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes, modulo 2 to the 64, of all rows of ``length`` words."""
    size = len(words) - length + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    result, power, done = np.zeros(size, np.uint64), words.astype(np.uint64) + np.uint64(1), 0
    factor, width = BASE, 1
    while length:  # hashes of 1, 2, 4, ... words, joined to the length
        if length & 1:
            result = result * factor + power[done : done + size]
            done += width
        length >>= 1
        if length:
            power = power[:-width] * factor + power[width:]
            factor, width = factor * factor, width * 2
    return result


def _free_rows(free: np.ndarray, length: int) -> np.ndarray:
    """Where rows of ``length`` free places begin."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[length:] == taken[: len(taken) - length])


def _matches(item: np.ndarray, document: np.ndarray, free: np.ndarray, open_: np.ndarray, length: int):
    """Free rows of the item by hash, and places in the document with a free row of an equal hash."""
    mine, theirs = _free_rows(free, length), _free_rows(open_, length)
    own, other = running_hashes(item, length)[mine], running_hashes(document, length)[theirs]
    hit = np.isin(other, own)
    return mine, own, theirs[hit], other[hit]


def tile(item: np.ndarray, document: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles (place in the item, place in the document, length): the longest first, never overlapping.

    What matches at one length also matches at all shorter ones, so the next length is found by halving.
    """
    free, open_ = np.ones(len(item), bool), np.ones(len(document), bool)
    tiles, longest = [], min(len(item), len(document))
    while longest >= least:
        low, high, middle = least - 1, longest, longest
        while low < high:
            if len(_matches(item, document, free, open_, middle)[2]):
                low = middle
            else:
                high = middle - 1
            middle = (low + high + 1) // 2
        if low < least:
            break
        mine, own, theirs, other = _matches(item, document, free, open_, low)
        places = defaultdict(list)
        for place, value in zip(mine.tolist(), own.tolist()):
            places[value].append(place)
        for at, value in zip(theirs.tolist(), other.tolist()):
            for place in places[value] if open_[at : at + low].all() else ():
                if free[place : place + low].all() and (item[place : place + low] == document[at : at + low]).all():
                    free[place : place + low] = open_[at : at + low] = False
                    tiles.append((place, at, low))
                    break
        longest = low - 1
    return tiles


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The lower-case words of all texts, end to end, and where each text begins, with the end last."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")), NO_WORD, " ")
    spaced = pc.replace_substring_regex(spaced, UNSPACED, r" \1 ")
    words = pc.ascii_split_whitespace(pc.utf8_trim(spaced, " "))
    flat, bounds = words.flatten(), words.offsets.to_numpy().astype(np.int64) - words.offsets[0].as_py()
    filled = np.concatenate([[0], np.cumsum(pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False))])
    return flat.filter(pc.greater(pc.binary_length(flat), 0)).dictionary_encode(), filled[bounds]


class Items:
    """Test items as word numbers, with an index of their seeds."""

    def __init__(self, rows: list[tuple[int, str]], least: int):
        words, bounds = split_words(pa.array([text for _, text in rows], pa.string()))
        self.least, self.vocabulary = least, words.dictionary
        numbers = words.indices.to_numpy().astype(np.int64) + 1
        self.items = [(item_id, numbers[a:b]) for (item_id, _), a, b in zip(rows, bounds, bounds[1:])]
        self.seeds = defaultdict(lambda: defaultdict(set))  # by their number of words: an item of fewer than ``least`` is one seed
        for place, (_, item) in enumerate(self.items):
            if len(item):
                for value in running_hashes(item, min(least, len(item))).tolist():
                    self.seeds[min(least, len(item))][value].add(place)

    def matches(self, texts: pa.Array) -> list[tuple[int, int, float, int, int]]:
        """Pairs that share a seed: place of the text, item_id, coverage, tiles and words in the longest tile."""
        words, bounds = split_words(texts)
        place = pc.fill_null(pc.index_in(words.dictionary, value_set=self.vocabulary), -1).to_numpy().astype(np.int64) + 1
        numbers = np.insert(place[words.indices.to_numpy()], bounds[1:], 0)  # a word that no item has ends each text
        bounds = bounds + np.arange(len(bounds))
        pairs = set()
        for size, seeds in self.seeds.items():
            hashes = running_hashes(numbers, size)
            for at in np.flatnonzero(np.isin(hashes, np.array([*seeds], np.uint64))).tolist():
                text = int(np.searchsorted(bounds, at, side="right")) - 1
                pairs.update((text, number) for number in seeds[int(hashes[at])])
        found = []
        for text, number in sorted(pairs):
            item_id, item = self.items[number]
            own = numbers[bounds[text] : bounds[text + 1]]
            sizes = [length for _, _, length in tile(item, own, min(self.least, len(item)))]
            if sizes:
                found.append((text, item_id, sum(sizes) / len(item), len(sizes), max(sizes)))
        return found


def _blocks(benchmark: DataFrame, size: int):
    """The test items in lists of about ``size`` characters; one list is held at a time."""
    block, held = [], 0
    for item_id, text in benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append((item_id, text))
        held += len(text)
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, least: int = 5, block_chars: int = 8 << 20) -> DataFrame:
    """Pairs of a document and a test item of which the document holds at least ``threshold``.

    Returns doc_id, item_id, coverage, n_tiles, longest (words in the longest tile) and text_hash,
    which tells documents apart that have no id or the same one.
    Words are compared in lower case, without punctuation; in Chinese, Japanese, Thai and other
    scripts without spaces, each letter is a word. Tiles have ``least`` words or more; an item of
    fewer words must occur whole. An item or text without words never matches. Test items are
    broadcast in blocks of ``block_chars`` characters at most, but for longer items, and each
    block meets all documents. Without items the result is empty.
    Repeated rows give repeated pairs.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").where("text IS NOT NULL")
    result = spark.createDataFrame([], FOUND)
    for block in _blocks(benchmark, block_chars):
        shared = spark.sparkContext.broadcast(block)

        def compare(batches, shared=shared):
            items = Items(shared.value, least)
            for batch in batches:
                rows = [(batch["doc_id"][row[0]].as_py(), *row[1:], batch["text_hash"][row[0]].as_py()) for row in items.matches(batch["text"]) if row[2] >= threshold]
                columns = list(zip(*rows)) or [[]] * 6
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32(), pa.int64())
                names = ("doc_id", "item_id", "coverage", "n_tiles", "longest", "text_hash")
                yield pa.record_batch({name: pa.array(column, kind) for name, column, kind in zip(names, columns, kinds)})

        result = result.unionByName(texts.mapInArrow(compare, FOUND))
    return result


def contamination_report(spark, root: str) -> DataFrame:
    """Documents of the corpus that hold most of a benchmark item, with the item and how much of it."""
    return contaminated(documents(spark, root), read_table(spark, root, "benchmark")).drop("text_hash")
