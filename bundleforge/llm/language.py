"""Language identification by compression.

One raw-content zstandard dictionary per language; a text belongs to the
language whose dictionary makes it smallest, and is rejected if the runner-up
comes too close.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from bundleforge.llm.batches import by_bytes
from bundleforge.llm.dictionaries import DictionaryCompressor, class_snippets, text_snippets
from bundleforge.session import ship_package

UNDETERMINED = "und"
SETTINGS = {"min_match": 5, "table_log": 14, "slice_bytes": 8192}
# Lower-case letters stay, other ASCII characters become blanks.
LETTERS_ONLY = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def language_bytes(text: str) -> bytes:
    """``text`` in lower case, its words apart by one blank, without digits and ASCII punctuation."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split())


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    snippets: int = 320, chars: int = 100) -> dict[str, bytes]:
    """Dictionary contents by language, from at most ``snippets`` snippets of
    ``chars`` characters of each language's texts."""
    found = class_snippets(text_snippets(labelled, text_col, chars, F.col(lang_col).alias("class")), snippets)
    return {lang: b" ".join(map(language_bytes, texts)) for lang, texts in found.items()}


def identify_languages(docs: DataFrame, languages: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text",
                       min_margin: float = 0.025, batch_bytes: int = 8 << 20) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``lang_pred``, ``score`` and ``accepted``.

    ``score`` (0 to 1) compares the smallest size with all others; it is 1 over
    the number of languages if all tie.  ``accepted`` is false if the second
    smallest size is less than ``min_margin`` larger, relative to it, which a text in
    a language that was not learned seldom reaches, or if the
    text has no letters or is null: then ``lang_pred`` is ``und`` and the score
    0.  Ties go to the language learned first, in alphabetical order.
    """
    ship_package(docs.sparkSession)
    contents = dict(sorted(languages.items()))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = DictionaryCompressor(contents, **SETTINGS)
        for batch in by_bytes(batches, "text", batch_bytes):
            found = []
            for text in batch.column("text").to_numpy(zero_copy_only=False):
                if not contents or text is None or not any(map(str.isalpha, text)):
                    found.append((UNDETERMINED, 0.0, False))
                    continue
                sizes = compressor.sizes(language_bytes(text))
                best = int(np.argmin(sizes))
                others = np.delete(sizes, best)
                margin = (others.min() - sizes[best]) / max(1, others.min()) if len(others) else 1.0
                score = 1 / np.exp(np.minimum(0, sizes[best] - sizes) / 4).sum()
                found.append((compressor.classes[best], float(score), bool(margin >= min_margin)))
            lang, score, accepted = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
                ["id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["id"], StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("accepted", BooleanType())])
    return rows.mapInArrow(classify, schema).withColumnRenamed("id", id_col)
