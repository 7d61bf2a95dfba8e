"""The corpus operators against brute-force versions and round trips, on small rows made up for the tests."""

import gzip
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from folio.llm import byte_bpe, contamination, licenses, quality, repeats, secret_scan, simhash, site_tree, token_files, warc
from folio.llm.suffix_array import common_prefixes, suffix_order

COLUMNS = "doc_id long, text string, digest string, shard int, key string, found string"
LONG = "word " * 40_000


def docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "d", 1, "k", "f") for row in rows], COLUMNS)


@pytest.fixture(scope="module")
def odd_rows():
    return [(1, None), (2, ""), (3, " \n\t"), (4, "naïve café ΣΑΣ 日本語 it's 42"), (4, "naïve café ΣΑΣ 日本語 it's 42"), (5, LONG), (None, "no id")]


def common(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_suffix_order_and_common_prefixes():
    random.seed(1)
    for _ in range(150):
        text = bytes(random.choices(b"ab\0", k=random.randint(0, 60))) * random.choice([1, 3])
        order = suffix_order(np.frombuffer(text, np.uint8), len(text) + 6)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(np.frombuffer(text, np.uint8), order)
        assert shared.tolist()[1:] == [common(text[a:], text[b:]) for a, b in zip(order, order[1:])]


@pytest.mark.parametrize("shard_bytes", [1 << 22, 3000])
def test_repeated_strings_are_removed_as_by_brute_force(spark, shard_bytes):
    random.seed(2)
    phrases = ["".join(random.choices("abcdé ", k=random.randint(10, 90))) for _ in range(20)]
    rows = [(i, "".join(random.choice(phrases) + random.choice(["", str(i)]) for _ in range(random.randint(0, 7)))) for i in range(120)]
    rows += [(900, None), (901, ""), (7, "a" * 200), (8, "a" * 120)]
    first, expected = {}, []
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(first.get(data[i : i + 50], doc), doc)
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc:
                gone[i : i + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", gone))
        expected.append((doc, len(data), sum(gone), spans, bytes(x for x, y in zip(data, gone) if not y)))
    found = repeats.remove_repeats(docs(spark, rows), shard_bytes=shard_bytes).collect()
    assert sorted((*row[:4], bytes(row[4])) for row in found) == sorted(expected)


def test_operators_return_a_row_for_every_odd_document(spark, odd_rows):
    table, ranks = docs(spark, odd_rows), byte_bpe.rank_file()
    for result in (repeats.remove_repeats(table), simhash.near_duplicates(table), byte_bpe.encode(table, ranks), quality.judge(table)):
        assert result.count() == len(odd_rows)
        assert {row[0] for row in result.select("doc_id").collect()} == {1, 2, 3, 4, 5, None}


def test_operators_accept_empty_tables(spark, tmp_path):
    table, ranks = docs(spark, []), byte_bpe.rank_file()
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        repeats.remove_repeats(table), simhash.near_duplicates(table), byte_bpe.encode(table, ranks), quality.judge(table),
        contamination.contaminated(table, items), licenses.find_licenses(table), site_tree.extract_main_text(pages),
        secret_scan.scan_history(table, f"{tmp_path}/ledger", key="doc_id"),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_byte_bpe_round_trip(spark, odd_rows):
    ranks = byte_bpe.rank_file()
    texts = {row.doc_id: bytes(row.text).decode() for row in byte_bpe.decode(byte_bpe.encode(docs(spark, odd_rows), ranks), ranks).collect()}
    assert texts == {doc: text or "" for doc, text in odd_rows}
    assert "".join(byte_bpe.parts("a  b c" * 90, 50)) == "a  b c" * 90


def test_token_files_hold_what_the_tokenizer_gives(spark, odd_rows, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.tokenizer_file())
    tokenizer.encode_special_tokens = True
    path = f"{tmp_path}/tokens"
    odd_rows = [*odd_rows, (None, "two rows without an id")]
    token_files.write_token_files(docs(spark, [*odd_rows, (9, "a\x01b <|endoftext|> \x01")]), path, token_files.tokenizer_file())
    stored = token_files.read_token_files(spark, path)
    for row in stored.collect():
        texts = [text or "" for doc, text in [*odd_rows, (9, "a\x01b <|endoftext|> \x01")] if doc == row.doc_id]
        assert row.ids in [[*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts]
    kept = stored.orderBy("part", "place").collect()
    index = token_files.token_index(stored).orderBy("start").collect()
    assert [(row.doc_id, row.n_tokens) for row in index] == [(row.doc_id, len(row.ids)) for row in kept]
    assert [row.start for row in index] == np.cumsum([0, *(row.n_tokens for row in index)])[:-1].tolist()


def test_fingerprints_and_groups_as_by_brute_force(spark):
    random.seed(3)
    base = [random.choice(["red", "Fox", "ran", "far", "off", "now"]) + str(random.randint(0, 99)) for _ in range(300)]
    rows = [(i, " ".join(base[:i] + ["new"] + base[i:])) for i in range(40)] + [(90, None), (91, " "), (92, "Two WORDS"), (93, "two words")]

    def simple(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))

    prints, group = {doc: simple(text) for doc, text in rows}, {doc: doc for doc, _ in rows}
    for _ in rows:
        for a in group:
            group[a] = min(group[b] for b in group if (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash.near_duplicates(docs(spark, rows)).collect()
    assert {row.doc_id: (row.fingerprint & (2**64 - 1), row.component_id) for row in found} == {doc: (prints[doc], group[doc]) for doc in group}


def test_reordered_benchmark_passages_are_found(spark):
    words = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "short one")], "item_id long, text string")
    moved = " ".join(["other", *words[20:], "text,", *words[:20], "end"]).upper()
    rows = [(1, moved), (2, " ".join(words[:10])), (3, None), (4, "short one"), (5, " ".join(f"{a} x" for a in words))]
    found = contamination.contaminated(docs(spark, rows), items, block_chars=50).drop("text_hash").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1.0, 2, 20), (4, 3, 1.0, 1, 2)]


def test_secrets_are_scanned_once_for_each_rule_version(spark, tmp_path):
    # Made-up credentials.
    rows = [("a", 'x token = "abcdef123"'), ("b", 'x token = "abcdef123"'), ("c", "PASSWD:short"), ("d", "token=abc"), ("e", None), ("a", "f" * 30)]
    versions, ledger = spark.createDataFrame(rows, "path string, text string"), f"{tmp_path}/ledger"
    found = secret_scan.scan_history(versions, ledger).collect()
    spans = sorted((row.path, x.rule, x.start, x.end) for row in found for x in row.found)
    assert spans == [("a", "assign", 2, 20), ("a", "hex", 0, 30), ("b", "assign", 2, 20)]
    assert len(found) == len(rows) and spark.read.parquet(ledger).count() == 5
    assert secret_scan.scan_history(versions, ledger).count() == len(rows) and spark.read.parquet(ledger).count() == 5
    newer = (*secret_scan.RULES[1:], secret_scan.Rule("assign", r"token=(\w+)", 3, 1, version=2))
    again = secret_scan.scan_history(versions, ledger, newer).collect()
    assert {row.path for row in again for x in row.found if x.rule == "assign"} >= {"d"}
    assert {tuple(row.scanned) for row in spark.read.parquet(ledger).collect()} >= {("assign@2",)}


def test_redaction_keeps_rows_and_columns(spark, tmp_path):
    table = docs(spark, [(1, "my token=abcdefgh end"), (2, None), (3, "clean")])
    clean = secret_scan.redact(table, f"{tmp_path}/ledger")
    assert clean.columns == table.columns
    assert {row.doc_id: row.text for row in clean.collect()} == {1: "my [assign] end", 2: None, 3: "clean"}


def test_licenses_need_their_sentences_in_order(spark):
    grant, source, binary, name = (licenses.SENTENCES[x].capitalize() + "." for x in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name"))
    rows = [(1, f"Code. {grant}\n{source} {binary}\n{name}"), (2, f"{grant} {binary} {source}"), (3, "Released under\nthe MIT License."),
            (4, "A licence of mine, with licensed parts."), (5, None), (6, "nothing")]
    found = {row.doc_id: (row.licenses, row.n_unknown) for row in licenses.find_licenses(docs(spark, rows)).collect()}
    assert found == {1: (["BSD-3-Clause"], 0), 2: ([], 0), 3: (["MIT"], 0), 4: ([], 1)}
    assert all(any(marker in sentence for marker in licenses.MARKERS) for sentence in licenses.SENTENCES.values())


MIT_TEXT = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
GPL_NOTICE = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""


def test_usual_licence_notices_are_recognised(spark):
    commented = "\n".join(f" * {line.strip()}" for line in GPL_NOTICE.split("\n"))
    rows = [(1, MIT_TEXT), (2, GPL_NOTICE), (3, commented), (4, "A heading without a stop\nReleased under the MIT License.")]
    found = {row.doc_id: (row.licenses, [x for x in row.sentences if x != "?"]) for row in licenses.find_licenses(docs(spark, rows)).collect()}
    gpl = (["GPL-3.0-or-later"], ["gpl-terms", "gpl-warranty"])
    assert found == {1: (["MIT"], ["mit-grant", "mit-notice", "mit-warranty"]), 2: gpl, 3: gpl, 4: (["MIT"], ["mit"])}


def test_quality_measures_and_model():
    text = "a b c d e f\na b c d e f\n \n#x"
    words = quality.measure_text(text)
    assert words[:5] == (13, 14, 1, 1, 12)
    votes = np.array([[1, 1, 1], [-1, -1, 1], [-1, 0, 1]])
    prior, added = quality.fit_votes(votes, np.array([900, 60, 40]))
    odds = prior + np.array([added[range(3), row + 1].sum() for row in votes])
    assert (odds > 0).tolist() == [True, False, False]


def test_long_clean_texts_are_kept(spark):
    random.seed(3)
    vocabulary = ["".join(random.choices("abcdefghij", k=6)) for _ in range(3000)]
    prose = lambda n: " ".join(random.choices(vocabulary, [1 / (i + 20) for i in range(3000)], k=n))
    rows = [(i, prose(120)) for i in range(300)] + [(1000, prose(25_000))]
    poor = [" ".join(random.choices(vocabulary[:12], k=100)) for _ in range(300)]
    rows += [(2000 + i, text.upper() if i % 2 else text.replace(" ", " * ")) for i, text in enumerate(poor)]
    kept = {row.doc_id for row in quality.judge(docs(spark, rows)).where("kept").collect()}
    assert kept == {*range(300), 1000}


def test_capitals_are_not_judged_without_letters(spark):
    rows = [(1, " ".join(str(1000 + i) for i in range(40))), (2, "1 + 1"), (3, "A plain line of text with ten or more words in it.")]
    found = {row.doc_id: row for row in quality.judge(docs(spark, rows)).collect()}
    capitals = f"vote_{[rule.name for rule in quality.RULES].index('capitals')}"
    assert {key: row[capitals] for key, row in found.items()} == {1: 0, 2: 0, 3: 1}
    assert {key: row.base_failed for key, row in found.items()} == {1: False, 2: True, 3: False}


def test_archives_round_trip(spark, tmp_path):
    html = "<p>é</p>" * 30
    rows = [(3, "http://a.example/", html), (1, "http://b.example/", html), (2, None, "short"), (5, "u", "short"), (4, "u", None)]
    path = f"file://{tmp_path}/archive"
    warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {row.record_id: row for row in warc.read_archives(spark, path).collect()}
    assert {key: row.record_type for key, row in found.items() if row.record_type != "response"} == {"<urn:page:3>": "revisit"}
    assert found["<urn:page:3>"].refers_to == "<urn:page:1>" and found["<urn:page:3>"].payload_bytes == len(html.encode())
    assert bytes(found["<urn:page:1>"].payload).decode() == html and bytes(found["<urn:page:4>"].payload) == b""
    narrow = warc.read_archives(spark, path, "record_id string, record_type string").where("record_type = 'revisit'")
    assert [row.record_id for row in narrow.collect()] == ["<urn:page:3>"]
    plain = tmp_path / "plain"
    plain.mkdir()
    for i, file in enumerate((tmp_path / "archive").glob("*.gz")):
        (plain / f"{i}.warc").write_bytes(gzip.decompress(file.read_bytes()))
        (plain / f"{i}-whole.warc.gz").write_bytes(b"".join(map(gzip.compress, re.split(rb"(?<=\r\n\r\n)(?=WARC/1.1)", gzip.decompress(file.read_bytes())))))
    assert warc.read_archives(spark, f"file://{plain}").count() == 2 * len(rows)


def test_main_text_leaves_boilerplate_out(spark):
    page = ('<html><head><title>t</title></head><body><div class="site-menu">Menu</div><div class="x7">Same on all pages</div><div class="story">'
            "<p>Text&amp;more {n} <b>bold\n word</b><p>Second {n}</div><div id=comments>Nice!</div><script>var a='</p>'</script></body></html>")
    rows = [(i, f"https://a.example/{i}", page.replace("{n}", str(i))) for i in range(9)]
    rows += [(20, None, None), (21, "no address", "<nav>a</nav><article><h1>T</h1><p>b<aside>c</aside></article><p>d")]
    found = {row.page_id: row.text for row in site_tree.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Text&more {i} bold word Second {i}" for i in range(9)} | {20: "", 21: "T b"}


def test_main_text_leaves_out_what_repeats_inside_articles(spark):
    page = '<body><main><div class="story"><p>Story {n}</p></div><div class="x7">Same on all pages</div></main></body>'
    rows = [(i, f"https://a.example/{i}", page.replace("{n}", str(i))) for i in range(9)]
    found = {row.page_id: row.text for row in site_tree.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i}" for i in range(9)}


@pytest.mark.parametrize("start", [
    "<html><head><title>t</title><meta charset=utf-8><body>", "<head><style>p {}</style>", "<noscript><img src=a>", "<template>", "<iframe src=a>",
    "<select><option>one<option>two", "<svg><path d='M0'/>", "<select><option>one<p></p><select><option>two</select>",
])
def test_text_after_an_omitted_end_tag_is_kept(start):
    assert site_tree.main_text(f"{start}<p>First<p>Second", frozenset()) == "First Second"


def test_word_encoder_keeps_slices_apart():
    with open(token_files.tokenizer_file(), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    texts = pa.array(["one", "two three", None, "one"])
    assert encoder(texts.slice(1), 2).to_pylist() == encoder(texts, 2).to_pylist()[1:]


def test_only_text_that_a_shard_repeats_itself_is_sorted(monkeypatch):
    sizes = []
    monkeypatch.setattr(repeats, "suffix_order", lambda text, depth: sizes.append(len(text)) or suffix_order(text, depth))
    everywhere = pa.table({"shard": pa.array([0] * 4, pa.int32()), "bucket": pa.array(range(4), pa.int32()), "held": pa.array([b"\xff" * 1000] * 4)})
    one, two, both = (np.random.default_rng(seed).bytes(400) for seed in range(3))
    for texts, most in (([one, two], 0), ([one + both, two + both], 1000)):
        table = pa.table({"doc_id": [1, 2], "text": pa.array(texts, pa.binary()), "shard": pa.array([0, 0], pa.int32())})
        found = repeats._local(2, 50, 1)(table, everywhere).to_pylist()
        assert sizes.pop() <= most
        assert sum(np.frombuffer(row["counts"], np.int64).sum() for row in found if row["bucket"] >= 0) == (702 if not most else 1151)

