"""Readers for the exported dumps: Parquet tables, or one JSON record per text.

Schemas are always explicit.  A dump may hold records that are no JSON or don't
fit the schema; those become error rows beside the good ones instead of
failing the read, or losing the fields that don't fit.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, IntegerType, LongType, MapType, StringType,
                               StructType)

from bundleforge.schemas import TABLE_SCHEMAS
from bundleforge.session import ship_package

# What a JSON value must be for a column of each type, and the largest whole numbers.
JSON_TYPES = {StructType: dict, MapType: dict, ArrayType: list, BooleanType: bool, DoubleType: (int, float), LongType: int, IntegerType: int}
LIMITS = {LongType: 1 << 63, IntegerType: 1 << 31}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its explicit schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(os.path.join(data_dir, f"{name}.parquet"))


def misfit(value: object, kind: DataType, at: str = "record") -> str | None:
    """Where ``value``, parsed from JSON, doesn't fit a column of type ``kind``; null fits everywhere."""
    if value is None:
        return None
    wanted, limit = JSON_TYPES.get(type(kind), str), LIMITS.get(type(kind))
    if not isinstance(value, wanted) or isinstance(value, bool) and wanted is not bool or limit and not -limit <= value < limit:
        return f"{at} is not of type {kind.typeName()}"
    parts: list[tuple[object, DataType, str]] = []
    if isinstance(kind, StructType):
        parts = [(value.get(f.name), f.dataType, f"{at}.{f.name}") for f in kind]
    elif isinstance(kind, MapType):
        parts = [(v, kind.valueType, f"{at}.{k}") for k, v in value.items()]
    elif isinstance(kind, ArrayType):
        parts = [(v, kind.elementType, f"{at}[{i}]") for i, v in enumerate(value)]
    return next(filter(None, (misfit(*part) for part in parts)), None)


def record_error(text: str | None, schema: StructType, key: str) -> str | None:
    """Why ``text`` is no record of a table with the id column ``key``; None if it is one."""
    try:
        record = json.loads(text or "")
    except (ValueError, RecursionError) as error:
        return f"no JSON: {error}"
    if not isinstance(record, dict):
        return "no JSON object"
    return f"no {key}" if record.get(key) is None else misfit(record, schema)


def parse_records(records: DataFrame, text_col: str, name: str, *kept: str | Column) -> tuple[DataFrame, DataFrame]:
    """Split JSON texts into typed rows of table ``name`` and unreadable records.

    Both keep the columns ``kept``.  The first has the table's columns beside
    them, the second ``record`` (the whole text) and ``reason``.  Fields may be
    absent, unknown or in any order; the table's first column is the id.
    """
    ship_package(records.sparkSession)
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    key = schema.names[0]

    def errors(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: record_error(text, schema, key)).astype(object)

    checked = records.select(*kept, F.col(text_col).alias("record")).withColumn("reason", F.pandas_udf(errors, StringType())("record"))
    typed = checked.filter(F.col("reason").isNull()).withColumn("row", F.from_json("record", schema))
    return typed.drop("record", "reason").select("*", "row.*").drop("row"), checked.filter(F.col("reason").isNotNull())


def read_json_dump(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Read a JSON-lines dump of table ``name`` (for example ``job_defs``) as ``parse_records`` does."""
    return parse_records(spark.read.text(path), "value", name)
