"""Packing of tokenized documents into fixed-length training sequences.

Harmonic packing: a piece whose length lies in (capacity / (k + 1),
capacity / k] belongs to class k, and every sequence of class k holds exactly
k pieces.  So a worker fills sequences by counting, without looking at other
workers' pieces, and passes them on with their tokens as they fill up.
Documents are first cut at lengths of capacity / k, which leaves nearly no room
in a sequence: full sequences, then the largest such fraction that fits, and so
on, at most a few pieces per document.  Only the last sequence of each class can
lack pieces when a worker ends; those of all workers are packed together.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from bundleforge.llm.batches import by_bytes
from bundleforge.llm.subwords import subword_encoder
from bundleforge.session import materialize, ship_package

PIECE = ["start", "offset", "length", "doc_tokens"]


def harmonic_cuts(length: int, capacity: int, finest: int = 16) -> list[int]:
    """Lengths of the pieces of a document of ``length`` tokens, in order.

    All but the last are capacity / k for some k.  What is left at the end is
    not cut further once it belongs to class ``finest`` or a finer one, where a
    sequence's unused part is below 1 / finest."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = -(-capacity // rest)
        piece = rest if k > finest else capacity // k
        pieces.append(piece)
        rest -= piece
    return pieces


def fill_sequences(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str, text_col: str,
                   batch_bytes: int = 2 << 20) -> DataFrame:
    """Tokenize every text, add ``end_id``, cut it and fill this worker's sequences.

    One row per sequence: ``sequence_id``, ``full``, ``input_ids`` (little-endian
    32-bit) and its ``pieces`` in order, each with ``id``, ``start`` (tokens of the document
    before it), ``offset`` (tokens of the sequence before it), ``length`` and ``doc_tokens``."""
    ship_package(docs.sparkSession)
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    piece = StructType([rows.schema["id"], *(StructField(n, LongType()) for n in PIECE)])
    schema = StructType([StructField("sequence_id", LongType()), StructField("full", BooleanType()),
                         StructField("input_ids", BinaryType()), StructField("pieces", ArrayType(piece))])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, worker, done = subword_encoder(spec), TaskContext.get().partitionId(), 0
        waiting: dict[int, list[tuple]] = {}

        def sequences(chosen: list[list[tuple]], full: bool, id_type: pa.DataType) -> pa.RecordBatch:
            """``chosen`` sequences, each a list of (ids, document, start, offset, length, tokens of the document)."""
            flat = list(zip(*(p for pieces in chosen for p in pieces), strict=True)) or [()] * 6
            types = [id_type, *[pa.int64()] * len(PIECE)]
            parts = pa.StructArray.from_arrays(list(map(pa.array, flat[1:], types)), ["id", *PIECE])
            ends = np.cumsum([0, *map(len, chosen)])
            numbers = (worker << 32) + done + np.arange(len(chosen))
            return pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array([full] * len(chosen), pa.bool_()),
                 pa.array([b"".join(p[0] for p in pieces) for pieces in chosen], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)], schema.names)

        id_type = None
        for batch in by_bytes(batches, "text", batch_bytes):
            ids, first = encoder.ids(batch.column("text"))
            id_type, filled = batch.schema.field("id").type, []
            for doc, begin, end in zip(batch.column("id").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                own = ids[begin:end].tobytes() + np.uint32(end_id).tobytes()
                start = 0
                for length in harmonic_cuts(end - begin + 1, capacity):
                    k = capacity // length
                    pieces = waiting.setdefault(k, [])
                    offset = pieces[-1][3] + pieces[-1][4] if pieces else 0
                    pieces.append((own[4 * start:4 * (start + length)], doc, start, offset, length, end - begin + 1))
                    if len(pieces) == k:
                        filled.append(waiting.pop(k))
                    start += length
            yield sequences(filled, True, id_type)
            done += len(filled)
        if waiting:
            yield sequences(list(waiting.values()), False, id_type)

    return rows.mapInArrow(fill, schema)


def ids_of(piece: F.Column) -> F.Column:
    """The ids of a ``piece`` of the row's sequence."""
    return F.substring("input_ids", (4 * piece["offset"] + 1).cast("int"), (4 * piece["length"]).cast("int"))


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every piece its ``sequence_id`` (below 0) and ``offset`` there; other columns stay.

    ``pieces`` has ``length``, ``worker`` and ``seat`` (the number of the piece among
    that worker's pieces of its class), and must be a stored table, since it is read several times.  A
    count per worker and class tells where each worker's pieces begin, so
    that only the last sequence of each class can lack pieces.  Those
    incomplete sequences hold a number of pieces that depends on the capacity
    alone, not on the data; they are packed together first-fit.  Places are found
    from lengths alone, and each piece, with its ids, then moves once to its place.
    """
    pieces = pieces.withColumn("class", F.expr(f"{capacity} div length"))
    classed = pieces.select("class", "worker", "seat", F.col("seat").alias("own_seat"), "length")
    of_class = Window.partitionBy("class")
    counts = (classed.groupBy("class", "worker").agg(F.count("*").alias("n"))
              .select("class", "worker",
                      (F.sum("n").over(of_class.orderBy("worker").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
                      .alias("before"), F.sum("n").over(of_class).alias("in_class")))
    seated = (classed.join(counts, ["class", "worker"]).withColumn("seat", F.col("before") + F.col("seat"))
              .withColumn("full", F.col("seat") < F.col("in_class") - F.col("in_class") % F.col("class")))
    full = (seated.filter("full")
            .withColumn("sequence_id", F.shiftleft(F.col("class"), 40) + F.expr("seat div class")))

    def first_fit(left: pd.DataFrame) -> pd.DataFrame:
        room: list[int] = []
        chosen = []
        left = left.sort_values(["length", "seat"], ascending=[False, True])
        for length in left["length"]:
            at = next((i for i, free in enumerate(room) if free >= length), len(room))
            if at == len(room):
                room.append(capacity)
            room[at] -= length
            chosen.append(at)
        return left.assign(sequence_id=chosen)[["class", "seat", "sequence_id"]]

    left = seated.filter("NOT full")
    fitted = left.select("class", "seat", "length").groupBy().applyInPandas(
        first_fit, "class long, seat long, sequence_id long")
    everything = full.unionByName(left.join(fitted, ["class", "seat"]))
    earlier = Window.partitionBy("sequence_id").orderBy("class", "seat").rowsBetween(Window.unboundedPreceding, -1)
    places = everything.select("class", "worker", F.col("own_seat").alias("seat"), (-1 - F.col("sequence_id")).alias("sequence_id"),
                               F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
    return pieces.join(places, ["class", "worker", "seat"]).drop("class", "worker", "seat")


def packed_sequences(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens, one row each:
    ``sequence_id``, ``input_ids`` (little-endian 32-bit) and, in the same order, ``pieces``
    (``id``, ``start``, ``offset``, ``length``, ``doc_tokens``).

    A null text counts as empty and yields the end token alone.  Rows with equal
    ids are packed as documents of their own.
    """
    filled = materialize(fill_sequences(docs, tokenizer_file, end_id, capacity, id_col, text_col))
    open_pieces = filled.filter("NOT full").select("sequence_id", "input_ids", F.posexplode("pieces").alias("seat", "piece"))
    left = materialize(open_pieces.select(F.col("sequence_id").alias("worker"), F.col("seat").cast("long").alias("seat"), "piece.id", "piece.start",
                                          "piece.length", "piece.doc_tokens", ids_of(F.col("piece")).alias("ids")))
    # Binary values are joined as hex digits; concatenating them one by one would take quadratic time.
    parts = F.array_sort(F.collect_list(F.struct("offset", "id", "start", "length", "doc_tokens", "ids")))
    rest = pack_pieces(left, capacity).groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "").alias("digits"),
        F.transform("parts", lambda p: F.struct(p["id"].alias("id"), *(p[n].alias(n) for n in PIECE))).alias("pieces"))
    return filled.filter("full").select("sequence_id", "input_ids", "pieces").unionByName(
        rest.select("sequence_id", F.unhex("digits").alias("input_ids"), "pieces"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents and return where each piece went: ``id_col``, ``start``,
    ``length``, ``ids_crc32`` (of its ids), ``doc_tokens``, ``sequence_id`` and ``offset``."""
    packed = packed_sequences(docs, tokenizer_file, end_id, capacity, id_col, text_col)
    pieces = packed.select("sequence_id", "input_ids", F.explode("pieces").alias("piece"))
    return pieces.select(F.col("piece.id").alias(id_col), "piece.start", "piece.length", F.crc32(ids_of(F.col("piece"))).alias("ids_crc32"),
                         "piece.doc_tokens", "sequence_id", "piece.offset")
