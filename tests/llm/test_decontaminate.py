"""Benchmark passages against a brute-force search, in several scripts and lengths."""

import random
import unicodedata

import pytest

from larder.llm import decontaminate, queries

ALPHABETS = ["abcdefghij", "абвгдежзик", "αβγδεζηθικ", "日本語文字列検索用"]


def letters(text):
    return [c.casefold()[0] for c in text or "" if unicodedata.category(c)[0] in "LNM"]


def fewest_edits(passage, text):
    """Edits that turn the passage into the nearest stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(passage, 1):
        new = [i]
        for j, y in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at:at + rng.randrange(2)] = rng.choice(["", "x", "ж"])
    return "".join(text)


def decorated(rng, text):
    """Other case, curly quotes and dashes in between."""
    return "".join((c.upper() if rng.random() < 0.5 else c) + rng.choice(["", "", "", " ", "’", "“", " — ", "。"]) for c in text)


@pytest.fixture(scope="module")
def passages():
    rng = random.Random(11)
    sizes = [8, 9, 10, 12, 15, 19, 20, 27, 30, 39, 40, 41, 60, 120]
    return [(k, "".join(rng.choice(ALPHABETS[k % 4]) for _ in range(size))) for k, size in enumerate(sizes * 2)]


@pytest.mark.parametrize("block_bytes", [4_000_000, 700])
def test_passages_match_a_search_of_all_places(spark, passages, block_bytes):
    rng = random.Random(12)
    docs = [(100 * k + n, "".join(rng.choice(ALPHABETS[k % 4]) for _ in range(30)) + decorated(rng, edited(rng, text, edits)) + "q r s")
            for k, text in passages for n, edits in enumerate([0, 1, len(text) // 10, len(text) // 10 + 1])]
    docs += [(9000, None), (9001, ""), (9002, "—"), (9003, passages[3][1] + " " + passages[7][1])]
    items = passages + [passages[3], (None, passages[7][1]), (80, None), (81, ""), (82, "short"), (83, "’")]
    found = decontaminate.find_passages(spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, row int, found string"),
                                        spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes).collect()
    got = {r.doc.doc_id: {(h.item_id, h.edits) for h in r.found} for r in found}
    assert len(found) == len(docs)
    for name, text in docs:
        want = {k for k, t in items if len(letters(t)) >= 8 and fewest_edits(letters(t), letters(text)) <= len(letters(t)) // 10}
        assert {k for k, _ in got[name]} == want, name


def test_places_are_bytes_of_the_text(spark):
    text = "до: «ПРИВЕТ, Большой мир»!"
    found = decontaminate.find_passages(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                                        spark.createDataFrame([("a", "привет большой мир")], "item_id string, text string")).first().found
    assert [(text.encode()[h.begin:h.end].decode(), h.edits) for h in found] == [("ПРИВЕТ, Большой мир", 0)]


def test_a_single_word_is_found_on_request(spark):
    docs, items = (spark.createDataFrame([(1, "Oh, yes!")], "doc_id long, text string"), spark.createDataFrame([(1, "yes")], "item_id long, text string"))
    assert [len(decontaminate.find_passages(docs, items, least_letters=n).first().found) for n in (8, 1)] == [0, 1]


def test_benchmark_query_of_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(1, "some words of a document")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    for k, (a, b) in enumerate([(docs.filter("false"), items), (docs, items.filter("false")), (docs, items)]):
        a.write.parquet(f"{scratch}/{k}/documents.parquet")
        b.write.parquet(f"{scratch}/{k}/benchmark.parquet")
    found = [[tuple(r) for r in queries.benchmark_passages(spark, f"{scratch}/{k}").collect()] for k in range(3)]
    assert found == [[], [], [(1, 1, 0, 24, 0, 1.0)]]
