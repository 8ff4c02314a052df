"""Allow or block web pages by their URL.

Editorial rules decide first.  For the rest, host names are segmented into
words (``casinowin`` into ``casino`` and ``win``) by a unigram Viterbi search
over the words of the pages themselves, and multinomial naive Bayes scores
the words of host and path.  Its training labels come from a short list of
words that mark unwanted hosts, so it also learns the words that go with them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleforge.session import materialize, ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words that mark hosts of gambling, adult, drug, advertising and spam pages.
UNWANTED_WORDS = ("ads", "adult", "bet", "bets", "casino", "escort", "gambling", "pills", "poker", "porn", "sex", "slots",
                  "spam", "viagra", "warez", "xxx")
HOST_NAME = re.compile(r"[a-z]+|[^a-z.\-_0-9]+")
LOOKED_UP = 24  # first letters by which words are looked up; the rest is compared afterwards


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, n), F.lit("")) for n in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def first_rule(host: F.Column, path: F.Column, rules: dict[str, str]) -> tuple[F.Column, F.Column]:
    """The longest of ``rules`` (host and path prefix, to verdict) that fits, and its verdict; null if none does.

    A rule fits its host and all its subdomains where the path starts with the rule's."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    chosen = F.coalesce(*fitting) if fitting else F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    return chosen["rule"], chosen["verdict"]


def word_counts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Every ``word`` (two letters a-z or more) in the text of the pages and how often it occurs (``n``)."""
    words = F.split(F.translate(F.regexp_replace(html_col, "<[^>]*>", " "), UPPER, LOWER), "[^a-z]+")
    return (pages.select(F.explode(words).alias("word")).filter(F.length("word") >= 2)
            .groupBy("word").agg(F.count("*").alias("n")))


class WordSplitter:
    """Splits names into words by a unigram Viterbi search."""

    def __init__(self, counts: dict[str, int], total: int | None = None) -> None:
        """``total`` is the sum of all counts, if ``counts`` has only the words that the names can hold."""
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {w: math.log(total / n) for w, n in counts.items()}
        self.unknown = math.log(total) + 2  # and once more per letter, so known words win
        self.sizes = sorted(set(map(len, counts)))

    def split(self, name: str) -> tuple[str, ...]:
        """The words of ``name`` with the smallest cost; what no word explains stays in one part."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            options = [(best[end - size][0] + self.cost[name[end - size:end]], end - size)
                       for size in self.sizes if size <= end and name[end - size:end] in self.cost]
            options += [(best[end - 1][0] + self.unknown, end - 1)]
            best.append(min(options))
        words, end = [], len(name)
        while end:
            begin = best[end][1]
            known = name[begin:end] in self.cost
            if not known and words and not words[-1][1]:
                words[-1] = (name[begin:end] + words[-1][0], False)
            else:
                words.append((name[begin:end], known))
            end = begin
        return tuple(w for w, _ in reversed(words))


@dataclass(frozen=True)
class UrlModel:
    """What splits names and weighs words.

    ``counts`` (``word``, ``n``) has all words of the pages, ``total`` their sum
    and ``marks`` the counts of unwanted words, which are never rare; ``weights``
    (``word``, ``weight``) has the log-odds for ``block`` of all words of URLs."""

    counts: DataFrame
    total: int
    marks: dict[str, int]
    weights: DataFrame


def host_words(hosts: DataFrame, counts: DataFrame, total: int, marks: dict[str, int]) -> DataFrame:
    """Each distinct ``host``, the ``words`` its names split into and whether one of ``marks`` is among them (``bad``).

    A host meets only the counts of words that its names contain, so the
    table of ``counts`` may have any size."""
    ship_package(hosts.sparkSession)
    hosts = materialize(hosts.select("host").distinct())
    names = hosts.select("host", F.explode(F.array_distinct(F.regexp_extract_all("host", F.lit("[a-z]{2,}"), F.lit(0)))).alias("name"))
    begins = names.select("host", "name", F.explode(F.expr("sequence(1, length(name) - 1)")).alias("begin"))
    parts = begins.select("host", "name", "begin", F.explode(F.expr(
        f"transform(sequence(2, least({LOOKED_UP}, length(name) - begin + 1)), n -> substring(name, begin, n))")).alias("start"))
    found = parts.join(counts.withColumn("start", F.substring("word", 1, LOOKED_UP)), "start").filter(
        F.substring(F.col("name"), F.col("begin"), F.length("word")) == F.col("word"))
    known = found.groupBy("host").agg(F.collect_set(F.struct("word", "n")).alias("known"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {k["word"]: k["n"] for own in batch.column("known").to_pylist() for k in own or ()}
            splitter = WordSplitter(found | marks, total)
            words = [[w for name in HOST_NAME.findall(host) for w in splitter.split(name)] for host in batch.column("host").to_pylist()]
            bad = [not marks.keys().isdisjoint(w) for w in words]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(words, pa.list_(pa.string())), pa.array(bad, pa.bool_())],
                                             ["host", "words", "bad"])

    return hosts.join(known, "host", "left").mapInArrow(split, "host string, words array<string>, bad boolean")


def url_words(urls: DataFrame, counts: DataFrame, total: int, marks: dict[str, int]) -> DataFrame:
    """``urls`` (``host``, ``path`` and others) with their ``words``: the host's, split,
    and the path's with ``/`` before them; every number in a path is ``#``.  ``bad`` comes from the host."""
    in_path = F.regexp_extract_all(F.regexp_replace(F.lower("path"), "[0-9]+", "#"), F.lit("[a-z]+|#"), F.lit(0))
    hosts = materialize(host_words(urls, counts, total, marks))
    return urls.join(hosts, "host").withColumn("words", F.concat("words", F.transform(in_path, lambda w: F.concat(F.lit("/"), w))))


def learn_urls(pages: DataFrame, url_col: str = "url", html_col: str = "html", unwanted: tuple[str, ...] = UNWANTED_WORDS,
               smoothing: float = 0.1) -> UrlModel:
    """Count words over all pages and weigh them by the hosts they occur with.

    A URL counts as unwanted if its host has an ``unwanted`` word.  Both word
    tables are stored whole."""
    counts = materialize(word_counts(pages, html_col))
    total = counts.agg(F.sum("n")).first()[0] or 0
    seen = {r["word"]: r["n"] for r in counts.filter(F.col("word").isin(*unwanted)).collect()}
    marks = {w: max(seen.get(w, 0), 1 + total // 100_000) for w in unwanted}
    total += sum(marks.values()) - sum(seen.values())
    host, path = url_parts(F.col(url_col))
    words = (url_words(pages.select(host.alias("host"), path.alias("path")), counts, total, marks)
             .select(F.explode("words").alias("word"), F.col("bad").cast("long").alias("bad")))
    found = materialize(words.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")))
    bad, good, n = (x or 0 for x in found.agg(F.sum("bad"), F.sum("good"), F.count("*")).first())
    if not bad:
        found = found.unionByName(pages.sparkSession.range(1).select(
            F.explode(F.array(*map(F.lit, unwanted)).cast("array<string>")).alias("word"), F.lit(1).cast("long").alias("bad"), F.lit(0).cast("long").alias("good")))
    weight = (F.log((F.col("bad") + smoothing) / (bad + smoothing * (n + 1)))
              - F.log((F.col("good") + smoothing) / (good + smoothing * (n + 1))))
    return UrlModel(counts, total, marks, found.select("word", weight.alias("weight")))


def judge_urls(pages: DataFrame, model: UrlModel, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
               threshold: float = 0.5) -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``score`` is the probability of an unwanted page, with equal odds before any
    word is seen; words that the model doesn't know say nothing.  Without a
    rule, ``verdict`` is ``block`` above ``threshold``, else ``allow``."""
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rows = materialize(url_words(urls, model.counts, model.total, model.marks).drop("bad").withColumn("row", F.monotonically_increasing_id()))
    # Sorted, so that the sum is the same in every run.
    weights = F.array_sort(F.collect_list("weight"))
    odds = (rows.select("row", F.explode("words").alias("word")).join(model.weights, "word")
            .groupBy("row").agg(F.aggregate(weights, F.lit(0.0), lambda done, w: done + w).alias("odds")))
    scored = rows.join(odds, "row", "left").withColumn("score", 1 / (1 + F.exp(-F.coalesce("odds", F.lit(0.0)))))
    rule, verdict = first_rule(F.col("host"), F.col("path"), rules)
    method = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return scored.select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, method).alias("verdict"), "score")
