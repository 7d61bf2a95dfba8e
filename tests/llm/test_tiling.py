"""String tiling against a plain greedy version, and benchmark items of any length and script."""

import random
import time

import numpy as np

from folio.llm.contamination import contaminated, tile


def greedy(item, document, least):
    """The longest common rows first, in order of the document, then of the item."""
    free, open_, tiles = [True] * len(item), [True] * len(document), []
    for length in range(min(len(item), len(document)), least - 1, -1):
        for at in range(len(document) - length + 1):
            for place in range(len(item) - length + 1):
                if all(free[place : place + length]) and all(open_[at : at + length]) and item[place : place + length] == document[at : at + length]:
                    free[place : place + length] = open_[at : at + length] = [False] * length
                    tiles.append((place, at, length))
    return tiles


def test_tiles_equal_a_plain_greedy_search():
    random.seed(8)
    for _ in range(300):
        item, document = ([random.randint(1, 3) for _ in range(random.randint(0, 25))] for _ in range(2))
        least = random.randint(1, 4)
        assert tile(np.array(item, np.int64), np.array(document, np.int64), least) == greedy(item, document, least)


def test_a_long_item_is_found_in_a_very_long_text_quickly():
    numbers = np.random.default_rng(1).integers(1, 5000, 200_000)
    item = np.concatenate([numbers[90_000:91_000], numbers[10_000:11_000]])
    began = time.process_time()
    assert sum(length for _, _, length in tile(item, numbers, 5)) == 2000
    assert time.process_time() - began < 10


def test_items_of_any_script_and_length_are_found(spark):
    items = spark.createDataFrame([(1, "北京是中华人民共和国的首都"), (2, "กรุงเทพเป็นเมืองหลวง"), (3, "Forty two."), (4, "?!"), (5, None)], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "他说：北京是中华人民共和国的首都。"), (2, "ว่ากรุงเทพเป็นเมืองหลวงครับ"), (3, "it is forty-two then"), (4, "forty or two"), (5, "上海是城市"), (6, "?!"), (7, None)],
        "doc_id long, text string")
    assert sorted((row.doc_id, row.item_id) for row in contaminated(docs, items).collect()) == [(1, 1), (2, 2), (3, 3)]
