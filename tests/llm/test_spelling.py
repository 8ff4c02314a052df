"""Spelling variants against a comparison of all pairs.  All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from bundleforge.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def edited(chance, word, letters):
    at, letter = chance.randrange(len(word)), chance.choice(letters)
    return chance.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])


def made_up_words(seed, letters, n):
    chance = random.Random(seed)
    words = {"".join(chance.choices(letters, k=chance.randint(6, 16))) for _ in range(n)} | {"a" * 9, "a" * 10, "ab" * 5, "ba" * 5}
    for _ in range(3):
        words |= {edited(chance, w, letters) for w in chance.choices(sorted(words), k=n)}
    return {w: chance.choice([1, 2, 3, 30, 500, 9000]) for w in sorted(words) if len(w) >= 5}


@pytest.mark.parametrize("letters", ["ab", "abcdé", "abcdefghijklmnopqrstuvwxyzß÷"])
def test_all_near_words_are_found(spark, letters):
    counts = made_up_words(len(letters), letters, 250)
    words = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r["word"]: r for r in spelling.spelling_variants(table).collect()}
    assert found.keys() == words.keys()
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best and words[best] >= 10 * words[word] else None
        r = found[word]
        assert (r["form"], r["n"], r["n_near"], r["form_n"]) == (forms[word], words[word], len(others), words.get(forms[word]))
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word]["root"] == root


def test_one_edit_spares_a_listed_gram():
    chance = random.Random(5)
    frequent = {g: 9 for g in ["ab", "aba", "abab", "ba", "bab", "aa", "aaa"]}
    for _ in range(4000):
        word = "".join(chance.choices("ab", k=chance.randint(5, 14)))
        other = edited(chance, word, "abc")
        size = spelling.longest_gram(len(word))
        (left, end), (right, stop) = spelling.safe_pair(word, size, frequent)
        grams = spelling.variable_grams(other, size, frequent)
        assert (left, word[left:end]) in [(b, other[b:e]) for b, e in grams] or (
            (len(word) - right, word[right:stop]) in [(len(other) - b, other[b:e]) for b, e in grams])


def test_words_of_texts(spark):
    texts = ["Strassen strassen STRASSENİ short", "Ünïcode×÷words ünïcode×÷words", None, "", "abcdefg1hijklmn", "x" * 100_000, "abcdefg漢hijklmn"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {r["word"]: r["n"] for r in spelling.count_words(docs, words_at_once=2).collect()}
    assert found == Counter({"strassen": 3, "Ünïcode×÷words": 1, "ünïcode×÷words": 1, "abcdefg": 2, "hijklmn": 2, "x" * 100_000: 1})
    assert spelling.spelling_variants(spelling.count_words(docs.filter("n > 1"))).count() == 0
