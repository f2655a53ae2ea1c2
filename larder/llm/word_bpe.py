"""Byte-pair encoding and decoding of whole texts with a trie of distinct words.

Words are inserted into a trie and visited depth first. Each node holds the last
token of its prefix's encoding: the one token that ends there and that merging would
leave standing next to the encoding of what precedes it. A prefix that many words
share is therefore encoded once, and a word costs only its own last letters.

Texts are split at white space into chunks, and chunks into words. Words keep their
encoding, whatever signs they stand next to, and each distinct chunk is looked up once
for many texts.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.workers import held

ODD_SPACES = "\x1c\x1d\x1e\x1f"  # white space to str.split, but not to the tokenizer


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies use for each byte: visible
    Latin-1 characters stand for themselves, the others follow from U+0100 in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes texts with a word-end byte-level BPE vocabulary (the JSON of a tokenizer file)."""

    def __init__(self, spec: str, max_cached: int = 300_000):
        import regex

        loaded = json.loads(spec)
        model = loaded["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab = model["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.rank = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.longest = max(map(len, self.vocab))
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in loaded["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        split = next(p["pattern"]["Regex"] for p in loaded["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words_of = regex.compile(split).findall
        self.letters = dict(enumerate(byte_letters()))
        self.packed = {t: np.int32(i).tobytes() for t, i in self.vocab.items()}
        self.max_cached = max_cached
        self.stands: dict[tuple[str, str], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Empty the caches of words and chunks, but for special tokens: their keys begin with a space, as no chunk does."""
        self.chunks = {f" {t}": self.entry(i, f"{t} ".encode()) for t, i in self.special.items()}
        self.words: dict = {}

    def entry(self, ids: bytes, text: bytes) -> tuple[bytes, bytes]:
        """What is kept of a chunk: its packed ids, and its tokens' text with a space behind each."""
        return ids, text

    def merged(self, symbols: list[str]) -> list[str]:
        """Merge by rank until nothing merges; for pairs of tokens, so the list is short."""
        while len(symbols) > 1:
            rank, i = min((self.rank.get(p, 1 << 60), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 60:
                break
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def stand_together(self, a: str, b: str) -> bool:
        """Whether merging the letters of ``a`` and ``b`` gives back exactly these two tokens."""
        tail = [*b]
        if b.endswith(self.end) and len(b) > len(self.end):
            tail = [*b[:-len(self.end) - 1], b[-len(self.end) - 1:]]
        return (a, b) not in self.rank and self.merged([*a, *tail]) == ([a, b] if a else [b])

    def encode_words(self, words: set[str]) -> dict[str, tuple[bytes, bytes]]:
        """Packed ids and token text of distinct words, which are given in byte letters.

        Sorted words are the leaves of their trie in depth-first order: what the next word
        shares with the one before is its path from the root, whose states are kept. States
        that no token of a word begins at are never computed.
        """
        packed, stands, longest = self.packed, self.stands, self.longest
        found: dict[str, tuple[bytes, str]] = {}
        last: list[str | None] = [""]  # the last token of each prefix
        starts = [0]  # and where it begins

        def find_last(word: str, n: int, suffix: str) -> tuple[str, int]:
            for start in range(max(0, n - longest), n):
                token = word[start:n] + suffix
                if token in packed:
                    before = last[start]
                    if before is None:
                        last[start], starts[start] = find_last(word, start, "")
                        before = last[start]
                    good = stands.get((before, token))
                    if good is None:
                        good = stands[before, token] = self.stand_together(before, token)
                    if good:
                        return token, start
            raise ValueError(f"no encoding of {word[:n]!r}")

        previous = ""
        for word in sorted(words):
            shared = 0
            for x, y in zip(previous, word):
                if x != y:
                    break
                shared += 1
            kept = min(shared + 1, len(last), len(word))
            more = len(word) - kept
            last[kept:] = [None] * more
            starts[kept:] = [0] * more
            if more > 500:  # in order, so that the calls don't nest as deep as a long word
                for n in range(1, len(word)):
                    if last[n] is None:
                        last[n], starts[n] = find_last(word, n, "")
            token, start = find_last(word, len(word), self.end)
            tokens = [token]
            while start:
                tokens.append(last[start])
                start = starts[start]
            tokens.reverse()
            found[word] = (b"".join([packed[t] for t in tokens]), (" ".join(tokens) + " ").encode())
            previous = word
        return found

    def learn(self, chunks: list[str]) -> None:
        """Encode the chunks (text between white space) that are not cached yet."""
        if len(self.stands) > 4 * self.max_cached:
            self.stands.clear()
        split = [(c, [c] if c.isalpha() else self.words_of(c)) for c in chunks]
        letters = {w: w.encode().decode("latin-1").translate(self.letters) for w in {w for _, ws in split for w in ws}.difference(self.words)}
        encoded = self.encode_words(set(letters.values()))
        words = self.words
        words.update((w, encoded[x]) for w, x in letters.items())
        for chunk, ws in split:
            if len(ws) == 1:
                self.chunks[chunk] = words[ws[0]]
            else:
                own = [words[w] for w in ws]
                self.chunks[chunk] = b"".join([x[0] for x in own]), b"".join([x[1] for x in own])

    def chunks_of(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if any(c in text for c in ODD_SPACES):
            import regex

            return [c for c in regex.split(r"\s+", text) if c]
        return text.split()

    def looked_up(self, texts: list[str]) -> tuple[list, pa.Array, np.ndarray]:
        """What is cached for each distinct chunk of the texts, which of them stands at
        each place, and the places where the texts begin and end."""
        pieces = []
        for text in texts:
            parts = self.special_split(text) if any(s in text for s in self.special) else [text]
            pieces.append(self.chunks_of(text) if len(parts) == 1 else [
                c for p in parts for c in ([f" {p}"] if p in self.special else self.chunks_of(p))])
        places = pa.array(list(chain.from_iterable(pieces)), pa.large_string()).dictionary_encode()
        seen = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [c for c in seen if c not in self.chunks]
        if len(self.chunks) + len(new) > self.max_cached:
            self.forget()
            new = [c for c in seen if c not in self.chunks]
        self.learn(new)
        return [self.chunks[c] for c in seen], places.indices, np.cumsum([0, *map(len, pieces)])

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Per text its ids as little-endian 32-bit integers, and the decoded text."""
        found, places, bounds = self.looked_up(texts)
        decoded = laid_out([text for _, text in found], places, bounds)
        return zip(laid_out([ids for ids, _ in found], places, bounds), (text[:-1].decode() for text in decoded))


def laid_out(parts: list[bytes], places: pa.Array, bounds: np.ndarray) -> list[bytes]:
    """The parts that stand at the places between each bound and the next, joined."""
    taken = pa.array(parts, pa.large_binary()).take(places)
    if not len(taken):
        return [b""] * (len(bounds) - 1)
    _, offsets, data = taken.buffers()
    ends = np.frombuffer(offsets, np.int64)[taken.offset + bounds].tolist()
    data = memoryview(data) if data else b""
    return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]


def encode_texts(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text", texts_at_once: int = 400) -> DataFrame:
    """One row per document: ``id``, ``ids`` (array of token ids) and ``decoded`` (the
    tokens' text as the vocabulary's plain decoding gives it, joined by spaces).

    ``spec`` is the content of the tokenizer's JSON file. Texts are handled whole; NULL
    and white space alone give no ids and an empty text. Special tokens are not added,
    but their strings inside a text stand for them. Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(WordEncoder, spec)
        for batch in batches:
            for start in range(0, len(batch), texts_at_once):
                part = batch.slice(start, texts_at_once)
                found = list(encoder.encode_texts([t or "" for t in part.column(1).to_pylist()]))
                ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids for ids, _ in found), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array([t for _, t in found], pa.string())], names=["id", "ids", "decoded"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(docs[id_col].alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"id {kind}, ids array<int>, decoded string")
