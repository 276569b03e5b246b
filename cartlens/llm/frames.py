"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import checkpoint_dir

#: Rows handed to a text function at a time, so that long texts stay few in memory.
ROWS_AT_ONCE = 1_000


_held: tuple[Hashable, Any] = (None, None)


def worker_table(key: Hashable, build: Callable[[], Any]) -> Any:
    """A large table that a worker process keeps between tasks, built once.

    Workers outlive the operator that they worked for, so the table of another key is given up first.
    """
    global _held
    if _held[0] != key:
        _held = (None, None)
        _held = (key, build())
    return _held[1]


def keyed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Only the key and text columns, named ``key`` and ``text``; a null text becomes empty."""
    return docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))


def map_rows(df: DataFrame, function: Callable[[pa.RecordBatch], dict[str, list] | None],
             schema: str) -> DataFrame:
    """Apply ``function`` to slices of Arrow batches; it returns the columns of ``schema`` as lists."""
    spark = df.sparkSession
    fields = _arrow_schema(spark, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                columns = function(batch.slice(start, ROWS_AT_ONCE))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], schema=fields)

    return df.mapInArrow(run, schema)


def filter_rows(df: DataFrame, text: str, keep: Callable[[str | None], bool]) -> DataFrame:
    """The rows whose text ``keep`` accepts, with all their columns."""
    place = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([keep(t.as_py()) for t in batch[place]], pa.bool_()))

    return df.mapInArrow(run, df.schema)


def rewrite_texts(df: DataFrame, text: str, rewrite: Callable[[str], str]) -> DataFrame:
    """All rows and columns with ``rewrite`` applied to the text; null texts stay null."""
    place = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if (t := x.as_py()) is None else rewrite(t) for x in batch[place]]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return df.mapInArrow(run, df.schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def key_type(df: DataFrame, key: str) -> str:
    """The type of a key column as it stands in a schema string."""
    return df.schema[key].dataType.simpleString()


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
