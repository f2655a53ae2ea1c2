"""The prefix trie against one built from a dictionary of prefixes."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from larder.llm.prefix_trie import conversation_turns, prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, node string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {conv: tuple(t[2:] for t in sorted(ts)) for conv, ts in turns.items()}
    members = defaultdict(list)
    for conv, seq in whole.items():
        for d in range(len(seq) + 1):
            members[seq[:d]].append(conv)
    children = Counter(seq[:-1] for seq in members if seq)
    leaves, saved = Counter(), Counter()
    for seq, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", seq[-1][1])) if seq else 0
        for d in range(len(seq) + 1):
            saved[seq[:d]] += (len(convs) - 1) * words
            leaves[seq[:d]] += not children[seq]
    ends = lambda seq: ",".join(str(c) for c in sorted(members[seq]) if whole[c] == seq)
    return Counter((min(m), len(seq), min(members[seq[:-1]]) if seq else None, len(m), children[seq], leaves[seq], saved[seq],
                    hashlib.sha256(ends(seq).encode()).hexdigest()) for seq, m in members.items())


@pytest.mark.parametrize("rows_per_block", [1, 3, 10_000])
def test_trie_of_odd_conversations(spark, rows_per_block):
    # Invented turns of few different texts, so that many conversations open or end alike.
    rng = random.Random(7)
    rows = [(conv, turn, rng.choice(["user", None]), rng.choice(["a b", "a  b\n", "", None, "é"]), "clash")
            for conv in [*range(60), 10**12, -5] for turn in range(rng.choice([1, 2, 3, 6]))]
    rows += rows[:9] + [(1000, None, "user", "last but first", "x"), (1000, 0, "user", "a b", "x"), (None, 0, "user", "of none", "x")]
    rows += [(conv, 0, "user", "hot opening", "x") for conv in range(2000, 2300)]
    rows += [(77, turn, "user", f"turn {turn}", "x") for turn in range(500)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_block)
    try:
        found = prefix_trie(conversation_turns(spark.createDataFrame(rows, SCHEMA).repartition(7)))
        assert found.columns == COLUMNS
        assert Counter(map(tuple, found.collect())) == brute_force(rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_no_conversations_and_a_conversation_without_turns(spark):
    assert prefix_trie(conversation_turns(spark.createDataFrame([], SCHEMA))).collect() == []
    silent = spark.sql("SELECT 4L AS conv_id, CAST(array() AS array<struct<digest: binary, words: int>>) AS turns")
    assert [r[:7] for r in prefix_trie(silent).collect()] == [(4, 0, None, 1, 0, 1, 0)]
