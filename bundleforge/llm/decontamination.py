"""Benchmark text inside training documents, by a positional inverted index.

``positional_index`` stores where every word of the corpus occurs.  It is kept
in segments of a few megabytes of text each, so a search needs no shuffle and
a segment fits in a task.  ``find_windows`` looks up windows of test text: it
starts from the occurrences of a window's rarest word and keeps those for
which the other words' lists have the position that their offset asks for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleforge.llm.batches import by_bytes, text_buffers
from bundleforge.session import materialize, ship_package

LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
# Digits, a-z and every byte of a non-ASCII character.
IN_WORD = np.array([b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A for b in range(256)])
HIT = "array<struct<start:int,stop:int>>"
SEGMENTS_AT_ONCE = 4  # that a task holds while it writes or reads a stored index


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, A-Z in lower case, and the number of words before each text."""
    data, offsets = text_buffers(texts)
    data = LOWER[data]
    inside = IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts_text = offsets[:-1][np.diff(offsets) > 0]
    begins[starts_text] = inside[starts_text]
    places = np.flatnonzero(begins)
    letters_before = np.concatenate([[0], np.cumsum(inside)])
    ends = letters_before[np.append(places, len(data))]
    words = pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside]))
    return words, np.searchsorted(places, offsets)


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", segment_bytes: int = 4 << 20) -> DataFrame:
    """One row per ``segment``: ``ids`` and ``n_words`` of its documents, its distinct
    ``terms``, how many ``positions`` each has (``counts``), and these lists one after the other, ascending.

    Positions count words through the segment and skip one number between
    documents.  A null text has no words.
    """
    ship_package(docs.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for segment, batch in enumerate(by_bytes(batches, "text", segment_bytes), segment):
            words, first = words_of(batch.column("text"))
            n_words = np.diff(first)
            named = words.dictionary_encode()
            codes = named.indices.to_numpy()
            places = np.arange(len(words)) + np.repeat(np.arange(len(n_words)), n_words)
            columns = {
                "ids": batch.column("id"), "n_words": pa.array(n_words, pa.int32()), "terms": named.dictionary.cast(pa.string()),
                "counts": pa.array(np.bincount(codes, minlength=len(named.dictionary)), pa.int32()),
                "positions": pa.array(places[np.argsort(codes, kind="stable")], pa.int32())}
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()), pa.array([segment])],
                [*columns, "segment"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(build, f"ids array<{kind}>, n_words array<int>, terms array<string>, counts array<int>, positions array<int>, segment long")


@dataclass(frozen=True)
class Windows:
    """Windows of test text: the ``terms`` they use, and per window the item and its words as numbers of terms (-1: none)."""

    terms: list[str]
    items: np.ndarray
    words: np.ndarray


def item_windows(items: list[tuple[str, str | None]], window_words: int = 10) -> Windows:
    """Every ``window_words`` consecutive words of each (id, text); a shorter text with words is one window."""
    words, first = words_of(pa.array([t for _, t in items], pa.string()))
    named = words.dictionary_encode()
    codes, rows = named.indices.to_numpy(), {}
    for item, (begin, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        for at in range(begin, max(end - window_words, begin) + 1 if end > begin else begin):
            window = codes[at:min(at + window_words, end)].tolist()
            rows[(item, *window, *[-1] * (window_words - len(window)))] = None
    table = np.array(list(rows), np.int64).reshape(-1, window_words + 1)
    return Windows(named.dictionary.to_pylist(), table[:, 0], table[:, 1:])


def occurrences(windows: Windows, terms: pa.Array, counts: np.ndarray, positions: np.ndarray,
                slop: int = 0, at_once: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where windows begin in one segment, as arrays of window numbers and positions.

    With ``slop`` 0 these are exact phrases.  Otherwise each word may be up to
    ``slop`` positions from its place, relative to the rarest one.
    """
    found = pc.index_in(pa.array(windows.terms, terms.type), value_set=terms)
    local = np.append(pc.fill_null(found, -2).to_numpy(zero_copy_only=False).astype(np.int64), -1)[windows.words]
    window = np.flatnonzero((local != -2).all(axis=1))
    if not len(window):
        return
    local = local[window]
    size = np.where(local >= 0, np.append(counts, 0)[local].astype(np.int64), np.iinfo(np.int64).max)
    order = np.argsort(size, axis=1, kind="stable")  # rarest first
    lists = np.cumsum(counts) - counts
    keys = (np.repeat(np.arange(len(counts), dtype=np.int64), counts) << 32) + positions
    rarest = order[:, 0]
    n = size[np.arange(len(window)), rarest]
    ends = np.cumsum(n)
    done = 0
    while done < len(window):
        stop = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + at_once, side="right")))
        part = np.arange(done, stop)
        row = np.repeat(part, n[part])
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n[part]) - n[part], n[part])
        start = positions[lists[local[row, rarest[row]]] + nth].astype(np.int64) - rarest[row]
        for k in range(1, order.shape[1]):
            column = order[row, k]
            term = local[row, column]
            wanted = (term << 32) + start + column
            at = np.searchsorted(keys, wanted - slop)
            there = (term < 0) | (keys[np.minimum(at, len(keys) - 1)] <= wanted + slop) & (at < len(keys))
            row, start = row[there], start[there]
        yield window[row], start
        done = stop


def find_windows(index: DataFrame, items: list[tuple[str, str | None]], id_col: str = "doc_id", window_words: int = 10,
                 slop: int = 2) -> DataFrame:
    """Search a stored positional index for the windows of ``items`` (id and text).

    One row per document: ``id_col``, its ``segment`` and ``place`` there, ``n_words``, ``hits`` (merged ranges of
    words inside exact occurrences), ``item_ids`` of these, and ``near_ids`` of
    items with a window of which every word is within ``slop`` of its place.
    ``items`` go to every task; give large sets in parts and merge the hits.
    """
    ship_package(index.sparkSession)
    windows = item_windows(items, window_words)
    names = np.array([None if i is None else str(i) for i, _ in items], object)
    width = (windows.words >= 0).sum(axis=1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, n_words, terms, counts, positions = (batch.column(c)[row].values for c in range(5))
                n_words, counts, positions = (x.to_numpy(zero_copy_only=False) for x in (n_words, counts, positions))
                first = np.cumsum(n_words + 1) - n_words - 1
                covered = np.zeros(int((n_words + 1).sum()) + 1, np.int64)
                exact, near = (set() for _ in range(2))
                for kind, distance in ((exact, 0), (near, slop)):
                    for window, start in occurrences(windows, terms, counts, positions, distance):
                        document = np.searchsorted(first, start, side="right") - 1
                        inside = (document >= 0) & (start + width[window] <= (first + n_words)[document])
                        window, start, document = window[inside], start[inside], document[inside]
                        pairs = np.unique(document * len(names) + windows.items[window])
                        kind.update(zip((pairs // len(names)).tolist(), (pairs % len(names)).tolist(), strict=True))
                        if not distance:
                            np.add.at(covered, start, 1)
                            np.add.at(covered, start + width[window], -1)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], (np.cumsum(covered) > 0).astype(np.int8), [0]])))
                hits, by_item, by_near = ([[] for _ in range(len(ids))] for _ in range(3))
                for begin, end in edges.reshape(-1, 2).tolist():
                    document = int(np.searchsorted(first, begin, side="right")) - 1
                    hits[document].append({"start": begin - int(first[document]), "stop": end - int(first[document])})
                for found, pairs in ((by_item, exact), (by_near, near - exact)):
                    for document, item in pairs:
                        found[document].append(names[item])
                spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([batch.column("segment")[row].as_py()] * len(ids)), pa.array(range(len(ids)), pa.int64()), pa.array(n_words, pa.int64()), pa.array(hits, spans), pa.array(by_item, pa.list_(pa.string())),
                     pa.array(by_near, pa.list_(pa.string()))], ["id", "segment", "place", "n_words", "hits", "item_ids", "near_ids"])

    kind = index.schema["ids"].dataType.elementType.simpleString()
    return (index.select("ids", "n_words", "terms", "counts", "positions", "segment")
            .mapInArrow(search, f"id {kind}, segment long, place long, n_words long, hits {HIT}, item_ids array<string>, near_ids array<string>")
            .withColumnRenamed("id", id_col))


def item_parts(benchmark: DataFrame, item_col: str, text_col: str, part_bytes: int) -> Iterator[list[tuple[str, str | None]]]:
    """The test items in lists of about ``part_bytes``, one in memory at a time."""
    part, size = [], 0
    for row in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        part.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= part_bytes:
            yield part
            part, size = [], 0
    yield part


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window_words: int = 10, part_bytes: int = 8 << 20) -> DataFrame:
    """Which words of each document lie inside ``window_words`` consecutive words of a benchmark item.

    One row per row of ``docs``: ``id_col``, ``n_words``, ``n_hit``, ``item_ids``
    (distinct, sorted as text), ``near_ids`` (items met with words out of place
    only) and ``contaminated``.  Null texts have no words; items without an id are listed as one null.  Rows that
    share an id stay apart.  Benchmarks above ``part_bytes`` are searched in parts, whose hits are merged.
    """
    index = materialize(positional_index(docs, id_col, text_col), group_rows=SEGMENTS_AT_ONCE)
    found, parts = None, 0
    for part in item_parts(benchmark, item_col, item_text_col, part_bytes):
        part_hits = find_windows(index, part, id_col, window_words)
        found = part_hits if found is None else found.unionByName(part_hits)
        parts += 1
    if parts > 1:
        found = found.groupBy("segment", "place").agg(F.first(id_col).alias(id_col), F.max("n_words").alias("n_words"), *(
            F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "item_ids", "near_ids")))
    union = F.aggregate(
        F.array_sort("hits"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop")),
        lambda done, hit: F.struct((done["n"] + F.greatest(hit["stop"] - F.greatest(hit["start"], done["stop"]), F.lit(0))).alias("n"),
                                   F.greatest(hit["stop"], done["stop"]).alias("stop")), lambda done: done["n"])
    items = F.array_sort(F.array_distinct("item_ids"))
    return found.select(id_col, "n_words", union.cast("long").alias("n_hit"), items.alias("item_ids"),
                        F.array_sort(F.array_except("near_ids", "item_ids")).alias("near_ids"),
                        (F.size("hits") > 0).alias("contaminated"))
