"""Spelling variants: rare words that are one edit away from a frequent one.

Near words are found over lists of grams of variable length.  Grams start with
two letters and grow while they are frequent, so that common beginnings don't
make long lists.  One edit leaves all grams alone that lie far enough from it;
each word is therefore listed under two grams only, the rarest ones of which
every edit spares at least one, and all words near it find it there.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleforge.llm.batches import by_bytes
from bundleforge.session import materialize, ship_package

LATIN_LETTERS = "A-Za-zÀ-ÿ"
SHORTEST_GRAM, LONGEST_GRAM = 2, 6


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LATIN_LETTERS, shortest: int = 7,
                batch_bytes: int = 8 << 20, words_at_once: int = 200_000) -> DataFrame:
    """``word`` and ``n`` (occurrences) of all maximal runs of at least ``shortest`` ``letters``, with A-Z lower-cased.

    ``letters`` is the inside of a character class.  A null text has no words.
    """
    ship_package(docs.sparkSession)
    runs = re.compile(f"[{letters}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Counter[str] = Counter()
        for batch in by_bytes(batches, "text", batch_bytes):
            for text in batch.column("text").drop_null().to_pylist():
                known.update(runs.findall(text.encode().lower().decode()))
            if len(known) > words_at_once:
                yield from rows(known)
                known.clear()
        yield from rows(known)

    def rows(known: Counter[str]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(known.keys(), pa.string()), pa.array(known.values(), pa.int64())], ["word", "n"])

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame, entries: int = 100_000) -> dict[str, int]:
    """How many places in the distinct ``words`` hold each frequent gram.

    Frequent means more than one place in ``entries``; so there are never more
    grams than ``entries``, however many words there are."""
    grams = F.flatten(F.transform(
        F.sequence(F.lit(SHORTEST_GRAM), F.least(F.lit(LONGEST_GRAM), F.length("word"))),
        lambda size: F.transform(F.sequence(F.lit(1), F.length("word") - size + 1), lambda at: F.substring(F.col("word"), at, size))))
    counted = materialize(words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("places")))
    total = counted.agg(F.sum("places")).first()[0] or 0
    return {r["gram"]: r["places"] for r in counted.filter(F.col("places") > total / entries).collect()}


def longest_gram(length: int) -> int:
    """The gram size for words of ``length`` letters: from five letters on, one edit can't touch both ends' grams."""
    return min(LONGEST_GRAM, (length - 1) // 2)


def variable_grams(word: str, longest: int, frequent: dict[str, int]) -> list[tuple[int, int]]:
    """Begin and end of the grams of ``word``: from each place on, the shortest
    one that is not frequent, without those that lie inside an earlier one."""
    found, covered = [], 0
    for begin in range(len(word) - SHORTEST_GRAM + 1):
        end = begin + SHORTEST_GRAM
        while end < len(word) and end - begin < longest and word[begin:end] in frequent:
            end += 1
        if end > covered:
            found.append((begin, end))
            covered = end
    return found


def safe_pair(word: str, longest: int, frequent: dict[str, int]) -> tuple[tuple[int, int], tuple[int, int]]:
    """The rarest two grams of which one edit anywhere in ``word`` leaves at least one alone.

    A gram depends on the ``longest`` letters from its begin on, and is left out
    if an earlier one covers it.  So an edit at place i spares grams with
    begin + longest <= i, and those after i that end beyond i + longest.
    """
    grams = variable_grams(word, longest, frequent)
    cost = [frequent.get(word[b:e], 0) for b, e in grams]
    best = left = None
    ahead = 0  # begins and ends both grow, so earlier choices for the left gram stay open
    for right, (begin, end) in enumerate(grams):
        while grams[ahead][0] + longest <= min(begin, end - longest):
            if left is None or cost[ahead] < cost[left]:
                left = ahead
            ahead += 1
        if left is not None and (best is None or cost[left] + cost[right] < best[0]):
            best = cost[left] + cost[right], left, right
    return grams[best[1]], grams[best[2]]


def near_words(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """All pairs of distinct ``words`` (``word``, ``n``) that one inserted, deleted or replaced letter
    turns into each other, once each: ``a``, ``a_n``, ``b``, ``b_n``.  Words need five letters or more."""
    def lists(batches: Iterator[pa.RecordBatch], listed: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                size = len(word)
                if listed:
                    (left, end), (right, stop) = safe_pair(word, longest_gram(size), frequent)
                    own = [f"{size}<{left}{word[left:end]}", f"{size}>{size - right}{word[right:stop]}"]
                else:  # words as long as this one, and those one letter shorter
                    own = [key for other in (size, size - 1) if other >= 5
                           for b, e in variable_grams(word, longest_gram(other), frequent)
                           for key in (f"{other}<{b}{word[b:e]}", f"{other}>{size - b}{word[b:e]}")]
                keys += own
                rows += [row] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(c.take(pa.array(rows, pa.int64())) for c in batch.columns)],
                                             ["key", "word", "n"])

    words = words.select("word", "n")
    listed, asked = (words.mapInArrow(lambda batches, kind=kind: lists(batches, kind), "key string, word string, n long")
                     for kind in (True, False))
    pairs = listed.withColumnsRenamed({"word": "a", "n": "a_n"}).join(asked.withColumnsRenamed({"word": "b", "n": "b_n"}), "key")
    new = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return pairs.filter(new).filter(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n").distinct()


def follow_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of at most 2 ** ``steps`` links from ``word`` to ``form``."""
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(steps):
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = materialize(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return reached


def spelling_variants(counts: DataFrame, least: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of ``counts`` (``word``, ``n``) that occur ``least`` times or more.

    One row per word: ``form`` (its near word with the largest ``n``, the first in
    code-point order among equals, if at least ``ratio`` times as frequent, else
    null), ``root`` (where forms lead in the end; the word itself without a
    form), ``n``, ``n_near`` (its near words) and ``form_n``.  Words need five letters or more.
    """
    ship_package(counts.sparkSession)
    words = materialize(counts.filter(F.col("n") >= least).select("word", "n"))
    pairs = materialize(near_words(words, frequent_grams(words)))
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("other"), F.col("a_n").alias("other_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    best = best.select("word", "n_near", F.col("best.other").alias("form"), (-F.col("best.less")).alias("form_n"))
    found = words.join(best, "word", "left")
    often = F.col("form_n") >= ratio * F.col("n")
    found = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     F.when(often, F.col("form")).alias("form"), F.when(often, F.col("form_n")).alias("form_n")))
    # Every link leads to a word at least ``ratio`` times as frequent, which bounds the chains.
    links = math.log(max(found.agg(F.max("n")).first()[0] or 1, 2), ratio)
    roots = follow_forms(found.filter("form IS NOT NULL"), math.ceil(math.log2(links + 1)))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
