"""Classes of text told apart by compression.

A class is a raw-content zstandard dictionary made of snippets of its texts.
A text that compresses better with one class's dictionary resembles that
class.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Short matches in a far part of a dictionary cost more than they save, which
# would favour small dictionaries; so only matches of min_match bytes count.
SEARCH = {"window_log": 17, "target_length": 16, "write_content_size": 0, "write_checksum": 0, "write_dict_id": 0}


def text_hash(text: F.Column) -> F.Column:
    """40 bits of a hash of ``text``."""
    return F.pmod(F.xxhash64(text), F.lit(1 << 40))


def text_snippets(docs: DataFrame, text_col: str, chars: int, *kept: str | F.Column) -> DataFrame:
    """The columns ``kept``, the ``hash`` of the text and the ``chars`` characters
    in its middle as ``snippet``.  Null and empty texts are left out."""
    text = F.col(text_col)
    middle = F.greatest(F.floor((F.length(text) - chars) / 2), F.lit(0)).cast("int") + 1
    return docs.filter(F.length(text) > 0).select(
        *kept, text_hash(text).alias("hash"), F.substring(text, middle, F.lit(chars)).alias("snippet"))


def class_snippets(rows: DataFrame, snippets: int) -> dict[object, list[str]]:
    """Up to ``snippets`` snippets of each ``class``, from ``rows`` of ``class``, ``hash`` and ``snippet``.

    They come from the texts with the smallest hashes, so the choice depends on
    content alone, and copies count once.  Null classes are left out.  The
    result has a fixed size per class and comes to the driver.
    """
    known = rows.filter(F.col("class").isNotNull())
    # At least about eight times as many different texts as asked for are ranked,
    # however large the class.  ``share`` has one row per class, as the result has.
    share = (known.select("class", "hash").distinct()
             .groupBy("class").agg((F.lit(8.0 * snippets * (1 << 40)) / F.count("*")).alias("below")))
    rows = (known.join(F.broadcast(share), "class").filter(F.col("hash") < F.col("below"))
            .groupBy("class", "hash").agg(F.min("snippet").alias("snippet"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("class").orderBy("hash")))
            .filter(F.col("rank") <= snippets).orderBy("class", "rank"))
    found: dict[object, list[str]] = {}
    for row in rows.collect():
        found.setdefault(row["class"], []).append(row["snippet"])
    return found


class DictionaryCompressor:
    """Compressed sizes of byte strings with each class's dictionary."""

    def __init__(self, contents: dict[object, bytes], min_match: int, table_log: int, slice_bytes: int) -> None:
        self.classes = list(contents)
        self.slice_bytes = slice_bytes
        self.compressors = []
        for content in contents.values():
            settings = zstandard.ZstdCompressionParameters(
                **SEARCH, min_match=min_match, hash_log=table_log, chain_log=table_log, search_log=3,
                strategy=zstandard.STRATEGY_LAZY2)
            # An empty dictionary is not allowed; one line feed tells nothing.
            known = zstandard.ZstdCompressionDict(content.rjust(8, b"\n"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=known))

    def sizes(self, data: bytes) -> np.ndarray:
        """The size of all of ``data`` by class.  It is compressed in slices, so that
        the dictionary, not the text's own beginning, explains each part."""
        parts = [data[i:i + self.slice_bytes] for i in range(0, len(data), self.slice_bytes)]
        return np.array([sum(len(c.compress(p)) for p in parts) for c in self.compressors], np.int64)
