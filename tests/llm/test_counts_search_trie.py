"""Token counts, ranked search and the conversation trie against brute-force versions, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from folio.llm import lexical_search, prefix_trie, token_counts

DOCS = "doc_id long, text string, n_tokens int, score string, item_id int"  # with names that the operators use themselves


def docs(spark, rows):
    return spark.createDataFrame([(*row, 0, "s", 1) for row in rows], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    random.seed(5)
    long = " ".join("".join(random.choices("abcde'<|>.,9é", k=random.randint(1, 9))) for _ in range(30_000))
    return [(1, None), (2, ""), (3, " \n\t"), (4, "it's<|endoftext|> 日本語。テスト  x"), (4, "it's<|endoftext|> 日本語。テスト  x"),
            (5, long), (6, "漢字，" * 9000), (7, "a" * 30_000), (None, "no id")]


@pytest.mark.parametrize("part_chars", [50, 1 << 17])
def test_token_counts_equal_those_of_whole_texts(spark, odd_texts, part_chars):
    path = token_counts.tokenizer_file()
    whole = Tokenizer.from_file(path)
    expected = []
    for doc, text in odd_texts:
        n = len(whole.encode(text or "", add_special_tokens=False))
        expected.append((doc, len((text or "").encode()), n, n > 512))
    found = token_counts.count_tokens(docs(spark, odd_texts), path, part_chars=part_chars).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_tokenizers_that_change_spaces_get_whole_texts():
    with open(token_counts.tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    assert token_counts.splits_safely(definition)
    assert not token_counts.splits_safely(definition.replace('"add_prefix_space":false', '"add_prefix_space":true').replace('"add_prefix_space": false', '"add_prefix_space": true'))


def brute_search(texts, items, best):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(doc, Counter(terms(text))) for doc, text in texts]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders, wanted = Counter(t for _, c in counts for t in c), defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    for item, own in wanted.items():
        scores = []
        for doc, c in counts:
            if doc is None or not c:
                continue
            length = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in own if t in c)
            scores += [(-score, doc)] if score > 0 else []
        yield from ((item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best]))


@pytest.mark.parametrize("item_bytes", [1 << 20, 300])
def test_ranked_search_finds_the_best_documents(spark, odd_texts, item_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 2000)
    random.seed(6)
    vocabulary = ["".join(random.choices("ABcdé1", k=3)) for _ in range(90)]
    weights = [1 / (i + 1) for i in range(90)]
    texts = [(100 + i, random.choice([" ", "-", "\0"]).join(random.choices(vocabulary, weights, k=random.randint(0, 60)))) for i in range(700)]
    texts += [(1000 + i, text) for i, (_, text) in enumerate(texts[:40])]  # copies, whose scores are equal
    items = [(i, " ".join(random.choices(vocabulary, weights, k=random.choice([1, 5, 80])))) for i in range(25)]
    items += [(1, "more terms"), (None, vocabulary[0]), (50, None), (51, "nowhere"), (52, " ")]
    found = lexical_search.search_documents(
        docs(spark, texts + odd_texts), spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, rank int"), 7, item_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute_search(texts + odd_texts, items, 7), key=str)


def test_ranked_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search_documents(docs(spark, []), items).count() == 0
    assert lexical_search.search_documents(docs(spark, [(1, None)]), items).count() == 0
    assert lexical_search.search_documents(docs(spark, [(1, "a b")]), items.limit(0)).count() == 0
    assert token_counts.count_tokens(docs(spark, []), token_counts.tokenizer_file()).count() == 0


def brute_trie(conversations):
    """Every node from the sequences of turns: conv_id -> [(role, text), ...]."""
    nodes = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    children = Counter(path[:-1] for path in nodes if path)
    leaves, saved = Counter(), Counter()
    for path in sorted(nodes, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(nodes[path]) - 1) * len(path[-1][1].split()) if path else 0
        if path:
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    for path, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        yield (min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), children[path], leaves[path], saved[path],
               hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("piece", [1, 3, 10_000])
def test_prefix_trie_equals_brute_force(spark, piece):
    random.seed(piece)
    conversations = {}
    for conv in range(60):  # made-up turns: few texts, so that many conversations begin alike
        start = random.choice(list(conversations.values()) or [[]])
        turns = start[: random.randint(0, 6)] + [(random.choice("ua"), random.choice(["", "x", "x y", "z z z"])) for _ in range(random.choice([0, 1, 2, 9]))]
        conversations[conv * 7 % 61] = turns
    conversations |= {100 + i: [("u", "x")] for i in range(15)}
    rows = [(conv, turn if turn else None, role, text or None, 1, "n") for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rows.append((None, 1, "u", "of no conversation", 1, "n"))
    turns = spark.createDataFrame(random.sample(rows, len(rows)), "conv_id long, turn int, role string, text string, depth int, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", piece)  # small pieces have many nodes on their edges
    try:
        found = prefix_trie.prefix_trie(turns, ids).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, found)) == sorted(brute_trie(conversations))


def test_prefix_trie_of_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
