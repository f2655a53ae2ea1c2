"""Token ids of whole texts, with the merges of all new words done together.

Gives the ids of ``word_bpe.WordEncoder``, without the tokens' text. Words that no text had before
are laid side by side in one array, and every step merges the best pair of each word at once.
"""

from __future__ import annotations

import numpy as np

from larder.llm.word_bpe import WordEncoder, laid_out

NO_MERGE = 1 << 20
LONG_WORD = 100  # bytes; longer words would need many steps of their own, and go through the trie


class WordIds(WordEncoder):
    def __init__(self, spec: str, max_cached: int = 500_000):
        super().__init__(spec, max_cached)
        number = {t: i for i, t in enumerate(self.vocab)}
        self.size = len(number)
        self.token_ids = np.array(list(self.vocab.values()), np.int32)
        pairs = sorted((number[a] * self.size + number[b], rank, number[a + b]) for (a, b), rank in self.rank.items())
        self.pairs, self.ranks, self.results = (np.array(c, np.int64) for c in zip(*pairs))
        self.results = self.results[np.argsort(self.ranks)]
        self.inner = np.array([number[self.letters[b]] for b in range(256)])
        self.last = np.array([number[self.letters[b] + self.end] for b in range(256)])

    def entry(self, ids: bytes, text: bytes) -> bytes:
        return ids

    def rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NO_MERGE)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word: repeatedly merge its pair of lowest rank, the first of equal ones."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        owner, token = np.repeat(np.arange(len(words)), sizes), self.inner[data]
        ends = np.cumsum(sizes) - 1
        token[ends] = self.last[data[ends]]
        rank = np.full(len(token), NO_MERGE)  # of each token with the next one in its word
        rank[:-1] = self.rank_of(token[:-1], token[1:])
        rank[ends] = NO_MERGE
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(token):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank * len(token) + np.arange(len(token)), starts)
            merges = best < NO_MERGE * len(token)
            going = np.repeat(merges, np.diff(np.append(starts, len(token))))
            done.append((owner[~going], token[~going]))
            at = best[merges] % len(token)
            token[at] = self.results[rank[at]]
            keep = going.copy()
            keep[at + 1] = False
            merged = np.zeros(len(token), bool)
            merged[at] = True
            owner, token, rank, merged = owner[keep], token[keep], rank[keep], np.flatnonzero(merged[keep])
            for left in (merged - 1, merged):
                left = left[(left >= 0) & (left + 1 < len(token))]
                rank[left] = np.where(owner[left] == owner[left + 1], self.rank_of(token[left], token[left + 1]), NO_MERGE)
            rank[-1:] = NO_MERGE
        owner, token = (np.concatenate(c) for c in zip(*done))
        packed = self.token_ids[token[np.argsort(owner, kind="stable")]].tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def learn(self, chunks: list[str]) -> None:
        """Encode the chunks (text between white space) that are not cached yet."""
        split = [(c, [c] if c.isalpha() else self.words_of(c)) for c in chunks]
        new = list({w for _, ws in split for w in ws}.difference(self.words))
        data = [w.encode() for w in new]
        short = [i for i, d in enumerate(data) if len(d) <= LONG_WORD]
        if short:
            self.words.update(zip([new[i] for i in short], self.merge_words([data[i] for i in short])))
        for word, letters in ((w, d.decode("latin-1").translate(self.letters)) for w, d in zip(new, data) if len(d) > LONG_WORD):
            self.words[word] = self.encode_words({letters})[letters][0]
        words = self.words
        self.chunks.update((c, words[ws[0]] if len(ws) == 1 else b"".join([words[w] for w in ws])) for c, ws in split)

    def ids_of(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian 32-bit integers."""
        return laid_out(*self.looked_up(texts))
