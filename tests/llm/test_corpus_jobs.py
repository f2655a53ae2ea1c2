"""Corpus operators against brute-force versions on small made-up rows with odd cases."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import decontaminate, exact_dedup, language_id, licenses, line_dedup, near_dedup, sharding, token_counts, warc, word_bpe
from larder.llm.components import connected_components

ODD_TEXTS = [None, "", " ", "\t\n", "one", "One  two", "one two", "日本 語", "a\x1cb", "x" * 3000, "<|endoftext|> it's", "é İΣ ½"]


def words(rng, n):
    return " ".join(rng.choice(["sun", "moon", "tree", "river", "stone", "cloud", "Bird", "fish"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = words(rng, rng.randrange(30, 90)).split(" ")
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 2, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append("  ".join(copy))
    return list(enumerate(texts, 1)) + [(None, "one two"), (3, "one two")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, row int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def digest_of_length(text):
    """A poor digest, under which different texts meet."""
    return (F.length(text) % 7).cast("string")


@pytest.mark.parametrize("digest", [exact_dedup.sha256_digest, digest_of_length])
def test_exact_copies_match_grouping_by_text(docs, rows, digest):
    groups = {}
    for i, t in rows:
        groups.setdefault(squeezed(t), []).append(i)
    found = exact_dedup.find_copies(docs, digest=digest).collect()
    assert len(found) == len(rows)
    for r in found:
        group = groups[squeezed(r.doc.text)]
        assert (r.keep_id, r.group_size) == (min(i for i in group if i is not None), len(group))
    assert sum(r.kept for r in found) == len(groups)


def test_exact_copies_of_an_empty_table(empty):
    assert exact_dedup.find_copies(empty).count() == 0


def near_groups(rows, percent):
    sets = []
    for _, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sets, group


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_match_all_pairs(docs, rows, percent):
    sets, group = near_groups(rows, percent)
    least = {}
    for (i, _), g in zip(rows, group):
        least[g] = min(x for x in (least.get(g), i) if x is not None) if i is not None or g in least else None
    want = sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)
    found = near_dedup.find_near_copies(docs, percent=percent).collect()
    assert sorted(((r.doc.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == want
    assert sum(r.kept for r in found) == len(set(group))


def test_near_copies_of_an_empty_table(empty):
    assert near_dedup.find_near_copies(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_shards_are_even_whole_and_gapless(spark):
    rng = random.Random(1)
    texts = ["copy"] * 50 + [None] + ["y" * rng.randrange(1, 300) + str(k) for k in range(3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select(
        "id", sharding.text_key(F.col("text")).alias("key"), (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"))
    found = sharding.shard_by_bytes(rows, 8, rows_per_part=100).collect()
    assert len(found) == len(texts) and len({r.shard for r in found if texts[r.id] == "copy"}) == 1
    sizes = [sum(r["size"] for r in found if r.shard == k) for k in range(8)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 8 + 2 * 300
    for k in range(8):
        slots = sorted(r.slot for r in found if r.shard == k)
        assert slots == list(range(len(slots)))


def test_shards_of_an_empty_table(spark):
    assert sharding.shard_by_bytes(spark.createDataFrame([], "id long, key long, size long")).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_near_lines_match_all_pairs(spark):
    rng = random.Random(2)
    lines = list(dict.fromkeys("".join(rng.choice("abé") for _ in range(rng.randrange(1, 16))) for _ in range(250)))
    found = {(r.a, r.b, r.distance) for r in line_dedup.link_lines(spark.createDataFrame(list(enumerate(lines)), "key long, line string")).collect()}
    want = {(i, j, d) for j, b in enumerate(lines) for i, a in enumerate(lines[:j])
            if (d := edit_distance(a, b)) <= 2 and d * 5 <= max(len(a), len(b))}
    assert found == want and want


def test_allowed_edits_grow_with_the_line(spark):
    rng = random.Random(7)
    lines = []
    for size in (28, 45, 83, 110, 170, 600):
        base = "".join(rng.choice("abcdé ") for _ in range(size))
        lines.append(base)
        for edits in (2, size // 20, size // 10, size // 10 + 1, size // 8):
            for kinds in ("swap", "cut", "add", "swap cut add"):
                copy = list(base)
                for _ in range(edits):
                    kind, place = rng.choice(kinds.split()), rng.randrange(len(copy))
                    copy[place:place + (kind != "add")] = [] if kind == "cut" else ["x"]
                lines.append("".join(copy))
    lines = list(dict.fromkeys(lines))
    found = {(r.a, r.b, r.distance) for r in line_dedup.link_lines(spark.createDataFrame(list(enumerate(lines)), "key long, line string")).collect()}
    want = {(i, j, d) for j, b in enumerate(lines) for i, a in enumerate(lines[:j]) if abs(len(a) - len(b)) <= 70
            if (d := edit_distance(a, b)) <= max(2, max(len(a), len(b)) // 10)}
    assert found == want and max(d for _, _, d in want) > 50


def test_known_words_are_not_encoded_again_next_to_other_signs(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = word_bpe.WordEncoder(f.read())
    (plain, text), = encoder.encode_texts(["tree house"])
    asked, encode_words = set(), encoder.encode_words
    monkeypatch.setattr(encoder, "encode_words", lambda words: asked.update(words) or encode_words(words))
    (marked, marked_text), none = encoder.encode_texts(["(tree) house!", ""])
    assert asked == {"(", ")", "!"} and none == (b"", "")
    assert marked[4:8] + marked[12:16] == plain and marked_text.split(" ")[1::2] == text.split(" ")


def test_repeated_lines(spark, empty):
    docs = spark.createDataFrame([(1, "the first line\n\nanother text here"), (2, "the first line \nthe frst line"), (3, None)], "doc_id long, text string")
    found = {(r.id, r.line_number): (r.links, r.kept) for r in line_dedup.find_repeated_lines(docs).collect()}
    assert found[1, 1][0] == found[2, 1][0] == found[2, 2][0] == 1 and found[1, 3] == (0, True)
    assert sum(kept for _, kept in found.values()) == 2
    assert line_dedup.find_repeated_lines(empty).count() == 0


def test_licenses_match_whole_texts_only(spark):
    docs = spark.createDataFrame([
        (1, "Copyright (c) 2020 A. Person\n\nReleased under the MIT licence!"), (2, "words\nLicensed under CC BY-NC 4.0.\r\nwords"),
        (3, "It was released under the MIT License. Then more."), (4, None), (5, ""), (6, "...")], "doc_id long, text string")
    found = {tuple(r) for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert found == {(1, "MIT", True, 1), (2, "CC-BY-NC-4.0", False, 1)}


def test_full_texts_of_common_licenses(spark):
    folder = "/usr/share/common-licenses"
    names = {"Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only",
             "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only", "MPL-2.0": "MPL-2.0"}
    rows = []
    for name in names:
        with open(f"{folder}/{name}", encoding="utf-8") as f:
            rows.append((name, f.read()))
    docs = spark.createDataFrame([*rows, ("part", rows[0][1][:5000])], "doc_id string, text string")
    found = licenses.scan_licenses(docs, licenses.known_licenses(spark)).filter("whole_text").collect()
    assert sorted((r.id, r.license_id) for r in found) == sorted(names.items())


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    own = {"en": "the and with house water of this is", "de": "und der nicht wasser haus ist mit eine", "fr": "les des avec maison eau est une dans"}
    rows = [(i, " ".join(rng.choices(own[lang].split(), k=12)), lang) for i, lang in enumerate(list(own) * 40)]
    model = language_id.learn_languages(spark.createDataFrame([*rows, (999, None, "en"), (998, "the", None)], "doc_id long, text string, lang string"))
    test = spark.createDataFrame([(i, " ".join(rng.choices(own[lang].split(), k=8)), lang) for i, lang in enumerate(list(own) * 20)]
                                 + [(100, None, "und"), (101, "12 !", "und"), (102, "", "und"), (103, "wassers", "de")], "doc_id long, text string, lang string")
    found = language_id.identify_languages(test, model).collect()
    assert all(r.lang_pred == r.doc.lang and 0 <= r.score <= 1 for r in found)


def test_unlabelled_documents_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "a clean text", None), (2, "日本", None), (3, "12 !", None), (4, "", None), (5, None, None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {tuple(r) for r in kept} == {(1, "a clean text", None), (2, "日本", None)}


def test_token_counts_use_the_cache(spark, docs, rows, scratch):
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = sorted(((i, len((t or "").encode()), len(encoder.encode(t or ""))) for i, t in rows), key=str)
    for _ in range(2):
        assert sorted(map(tuple, token_counts.count_tokens(docs, f"{scratch}/cache", model).collect()), key=str) == want
    assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for _, t in rows})


def test_encoding_matches_the_tokenizer_library(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        spec = f.read()
    library = Tokenizer.from_file(path)
    want = []
    for i, t in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids
        want.append((i, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, word_bpe.encode_texts(docs, spec).collect()), key=str) == sorted(want, key=str)
    assert word_bpe.encode_texts(empty, spec).count() == 0


def test_passages_are_found_with_edits(spark):
    rng = random.Random(4)
    items = [(k, words(rng, 25)) for k in range(20)] + [(50, None), (51, "tiny")]
    docs = [(k, words(rng, 10) + "\n" + t.upper().replace(" ", ", ").replace("9", "8", 3) + words(rng, 10)) for k, t in items[:20]]
    docs += [(100, words(rng, 200)), (101, None), (102, ""), (103, "tiny")]
    found = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string"), block_bytes=1500).collect()
    assert {r.doc.doc_id: [x.item_id for x in r.found] for r in found} == {i: [i] if i < 100 else [] for i, _ in docs}


def test_archives_round_trip(spark, scratch):
    payloads = ["a\r\n\r\nWARC/1.1\r\n", "", None, "same é", "same é", "b", "same é", ""]
    rows = spark.createDataFrame([(f"urn:page:{i}", "response", None if i == 1 else f"http://x.test/{i}", None, p) for i, p in enumerate(payloads)],
                                 "record_id string, record_type string, url string, refers_to string, text string")
    payload = F.coalesce("text", F.lit("")).cast("binary")
    warc.write_archives(rows.withColumns({"payload_digest": warc.payload_digest(payload), "payload": payload}), f"{scratch}/in", 3)
    warc.deduplicate_archives(spark, f"{scratch}/in", f"{scratch}/out", 3, least_bytes=1)
    found = {r.record_id[-1]: r for r in warc.with_originals(warc.read_archives(spark, f"{scratch}/out")).collect()}
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {"4": "urn:page:3", "6": "urn:page:3"}
    assert [found[str(i)].payload_bytes for i in range(8)] == [len((p or "").encode()) for p in payloads]
    stored = {r.record_id[-1]: bytes(r.payload) for r in warc.read_archives(spark, f"{scratch}/out").collect()}
    assert stored["0"] == payloads[0].encode() and stored["4"] == b""
    import base64
    assert found["5"].payload_digest == base64.b32encode(hashlib.sha1(b"b").digest()).decode()
