"""Token counts of whole texts.

Arrow batches are cut so that each holds about the same number of bytes,
long texts are cut at places that no token spans, and only lengths leave the
Python workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bundleforge.llm.batches import by_bytes
from bundleforge.llm.subwords import subword_encoder
from bundleforge.session import ship_package


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 batch_bytes: int = 8 << 20) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_file`` is a JSON file of the tokenizers library on the machine
    that plans the query.  No begin, end or padding tokens are added; special
    strings inside texts are treated as the library does by default.  A null
    text counts as empty and has no tokens; rows with equal ids stay apart;
    other columns are not read.
    """
    ship_package(docs.sparkSession)
    spec = Path(tokenizer_file).read_text(encoding="utf-8")

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_encoder(spec)
        for batch in by_bytes(batches, "text", batch_bytes):
            counts = pa.array(encoder.counts(batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), counts],
                                             ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    schema = StructType([rows.schema["id"], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return rows.mapInArrow(lengths, schema).withColumnRenamed("id", id_col)
