"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

from larder.llm.spelling import cheapest_pivots, frequent_words, group_variants, words_of


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) == len(b):
        return a[start + 1:] == b[start + 1:]
    longer, shorter = (a, b) if len(a) > len(b) else (b, a)
    return longer[start + 1:] == shorter[start:]


def brute_force(counts):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_of_words_that_repeat_bigrams(spark):
    # Invented words of few letters: nearly all have repeated bigrams and many words one letter away.
    rng = random.Random(3)
    counts = {"".join(rng.choices("abé", k=rng.choice([5, 6, 7]))): rng.choice([3, 3, 4, 6, 12, 50]) for _ in range(400)}
    counts |= {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "x" * 3000: 3, "x" * 3001: 9}
    found = group_variants(spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n bigint, form string").repartition(5))
    assert set(map(tuple, found.collect())) == brute_force(counts)


def test_words_are_runs_of_latin_letters_with_only_ascii_lowered(spark):
    docs = spark.createDataFrame([(1, "Éclair éclair ÉCLAIR naïve-Naïve x2y"), (2, None), (3, ""), (3, "NAÏVE")], "doc_id int, text string")
    assert Counter(map(tuple, words_of(docs).collect())) == Counter(
        [(1, "Éclair"), (1, "éclair"), (1, "Éclair"), (1, "naïve"), (1, "naïve"), (1, "x"), (1, "y"), (3, "naÏve")])
    assert set(map(tuple, frequent_words(words_of(docs), 5, 2).collect())) == {("Éclair", 2), ("naïve", 2)}
    assert group_variants(frequent_words(words_of(docs.limit(0)))).collect() == []


def test_pivots_are_the_cheapest_pair_apart():
    rng = random.Random(1)
    for _ in range(500):
        places = sorted(rng.sample(range(9), rng.randint(3, 7)))
        grams = [(p, rng.randint(1, 9)) for p in places]
        a, b = cheapest_pivots(grams)
        cost = dict(grams)
        assert b - a > 1 and cost[a] + cost[b] == min(x + y for p, x in grams for q, y in grams if q - p > 1)
