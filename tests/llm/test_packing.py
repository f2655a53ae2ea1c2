"""Packed sequences hold every token once, and are planned without padding."""

import os
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from larder.llm.packing import closest_fill, encoded, pack_documents
from larder.llm.word_ids import WordIds

SCHEMA = "doc_id bigint, text string, length string, key int"


@pytest.fixture(scope="module")
def spec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def library_ids(spec, texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]


ODD_TEXTS = ["", "  \n", "Don't STOP, it's 12345!", "a\x1cb <|endoftext|> c", "é" * 300, "x" * 5000, "😀😀 日本語", "ſ İ ǅ Σας", "the " * 900]


def test_runs_of_texts_give_every_document_its_ids(spark, spec):
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), (90, None), (91, "the end")], "doc_id long, text string").coalesce(1)
    want = [[*ids, 2] for ids in library_ids(spec, [*ODD_TEXTS, "", "the end"])]
    for run_bytes in (1, 700, 4 << 20):
        found = encoded(docs, spec, 2, run_bytes=run_bytes).orderBy("id").collect()
        assert [np.frombuffer(r.ids, np.int32).tolist() for r in found] == want


def test_ids_equal_those_of_the_library(spec):
    assert [np.frombuffer(i, np.int32).tolist() for i in WordIds(spec).ids_of(ODD_TEXTS)] == library_ids(spec, ODD_TEXTS)


def test_cache_that_overflows_gives_the_same_ids(spec):
    small, texts = WordIds(spec, max_cached=20), [f"word{i} again{i % 7}" for i in range(90)]
    found = [i for k in range(0, 90, 9) for i in small.ids_of(texts[k:k + 9])]
    assert [np.frombuffer(i, np.int32).tolist() for i in found] == library_ids(spec, texts)


def test_choice_closest_to_a_full_window():
    for counts in ({5: 1, 4: 3}, {7: 2, 3: 1}, {9: 5}, {6: 1, 5: 1, 2: 1, 1: 1}, {8: 1, 3: 4}):
        used = closest_fill(counts, 16)
        sums = {max(counts) + sum(c) for k in range(8) for c in combinations_with_replacement(sorted(counts), k)
                if all(c.count(x) <= n - (x == max(counts)) for x, n in counts.items())}
        assert used[max(counts)] >= 1 and all(n <= counts[x] for x, n in used.items())
        assert sum(x * n for x, n in used.items()) == max(s for s in sums if s <= 16)


@pytest.mark.parametrize("texts", [
    ODD_TEXTS + [None, "a b c"] + [f"w {'x ' * (i % 40)}" for i in range(300)],
    ["one two three four five six seven eight nine"] * 200,  # equal lengths that don't divide a sequence
    ["a"], []])
def test_every_token_lies_in_one_piece(spark, spec, texts):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), spec, capacity=64).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        parts[p.id].append((p.start, np.frombuffer(p.ids, np.int32).tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    wanted = {i: ids + [2] for i, ids in enumerate(library_ids(spec, [t or "" for t in texts]))}
    assert {i: [t for _, ids in sorted(ps) for t in ids] for i, ps in parts.items()} == wanted
    assert all(p.doc_tokens == len(wanted[p.id]) for p in pieces)
    sizes = []
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        sizes.append(sum(n for _, n in places))
    short = [s for s in sizes if s != 64]
    assert all(s & (s - 1) == 0 for s in short) and sum(short) < 64
