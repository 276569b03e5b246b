"""Token IDs of documents in binary shards, with constant-time access by key.

A store is a folder. Each shard covers a range of keys and has three files:

* ``NAME.ids``: the documents' token IDs in ascending key order, as raw
  little-endian unsigned integers without gaps, of 16 bits if the vocabulary
  allows it and of 32 bits otherwise;
* ``NAME.index``: a minimal perfect hash index from a key to its document;
* ``NAME.arrow``: the keys in the same order and where each document ends.

``manifest`` is a Parquet table with one row per shard. A task names its files
uniquely and only the rows of successful tasks reach the manifest, so files of a
lost or repeated task are never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.frames import key_type, keyed_texts, map_rows
from cartlens.llm.key_index import KeyIndex
from cartlens.llm.tokens import encoder

MANIFEST = "shard int, name string, width int, documents long, tokens long"


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if ":" in folder else os.path.abspath(folder))


def _key_bytes(key) -> bytes:
    return b"\0null" if key is None else str(key).encode()


def write_token_store(docs: DataFrame, folder: str, vocabulary: str, key: str = "doc_id",
                      text: str = "text", end_id: int = 0, shards: int | None = None) -> DataFrame:
    """Encode every text, append ``end_id``, write the store and return its manifest.

    A null text counts as empty and holds the end ID alone. Rows with equal keys
    are kept next to each other; a null key is a key like any other and comes
    first. An empty table gives a store without documents.
    """
    spark = docs.sparkSession
    count = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        files.create_dir(root, recursive=True)
        name = f"shard-{uuid.uuid4().hex}"
        encode, width = encoder(vocabulary).encode, encoder(vocabulary).width
        keys, ends, total = [], [], 0
        with files.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                keys.append(batch.column(0))
                for value in batch.column(1):
                    ids = encode(value.as_py()) + end
                    out.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
                    total += len(ids) // 4
                    ends.append(total)
        if not ends:
            files.delete_file(f"{root}/{name}.ids")
            return
        column = pa.chunked_array(keys)
        first: dict[bytes, int] = {}
        for i, value in enumerate(column.to_pylist()):
            first.setdefault(_key_bytes(value), i)
        with files.open_output_stream(f"{root}/{name}.index") as out:
            out.write(KeyIndex.build(list(first), list(first.values())).to_bytes())
        table = pa.table({"key": column, "end": pa.array(ends, pa.int64())})
        with files.open_output_stream(f"{root}/{name}.arrow") as out, \
                pa.ipc.new_file(out, table.schema) as writer:
            writer.write_table(table)
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([name]), pa.array([width], pa.int32()), pa.array([len(ends)]), pa.array([total])],
            names=["shard", "name", "width", "documents", "tokens"])

    rows = keyed_texts(docs, key, text)
    (rows.repartitionByRange(count, "key").sortWithinPartitions("key")
         .mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest"))
    return spark.read.parquet(f"{folder}/manifest")


class Shard:
    """One shard, opened for reading; documents are fetched by key."""

    def __init__(self, folder: str, name: str, width: int):
        files, root = _file_system(folder)
        with files.open_input_stream(f"{root}/{name}.index") as f:
            self._index = KeyIndex.from_bytes(f.read())
        with files.open_input_file(f"{root}/{name}.arrow") as f:
            table = pa.ipc.open_file(f).read_all()
        self.keys = table["key"].to_pylist()
        self._ends = np.concatenate([[0], table["end"].to_numpy()])
        self._width = width
        self._ids = files.open_input_file(f"{root}/{name}.ids")

    def find(self, keys: list) -> np.ndarray:
        """Place of each key's first document in the shard, -1 for keys it does not hold."""
        return self._index.find([_key_bytes(k) for k in keys])

    def span(self, place: int) -> tuple[int, int]:
        """First ID and number of IDs of the document at a place."""
        start = int(self._ends[place])
        return start, int(self._ends[place + 1]) - start

    def ids(self, place: int) -> np.ndarray:
        """The IDs of the document at a place, as unsigned 32-bit integers."""
        start, length = self.span(place)
        self._ids.seek(self._width * start)
        return np.frombuffer(self._ids.read(self._width * length), f"<u{self._width}").astype("<u4")

    def close(self) -> None:
        self._ids.close()


def read_token_store(spark: SparkSession, folder: str, key: str = "doc_id",
                     type_of_key: str = "bigint") -> DataFrame:
    """One row per stored document, each fetched by its key through the shard's index.

    ``start`` counts the IDs of all documents before it in the whole store. Of
    documents with one key, the index names the first and the others follow it.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("name", "width", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))

    def read(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {c: [] for c in (key, "start", "n_tokens", "ids_crc32")}
        for name, width, first in zip(*(batch[c].to_pylist() for c in ("name", "width", "first")), strict=True):
            shard = Shard(folder, name, width)
            seen: dict = {}
            for value, place in zip(shard.keys, shard.find(shard.keys).tolist(), strict=True):
                place += seen.setdefault(value, 0)
                seen[value] += 1
                start, length = shard.span(place)
                out[key].append(value)
                out["start"].append(first + start)
                out["n_tokens"].append(length)
                out["ids_crc32"].append(zlib.crc32(shard.ids(place)))
            shard.close()
        return out

    shards = max(1, manifest.count())
    return map_rows(placed.repartition(shards), read,
                    f"`{key}` {type_of_key}, start long, n_tokens long, ids_crc32 long")


def lookup(spark: SparkSession, folder: str, keys: list) -> dict:
    """Token IDs of a few documents by key, without reading any other document."""
    found = {}
    for row in spark.read.parquet(f"{folder}/manifest").select("name", "width").toLocalIterator():
        shard = Shard(folder, row["name"], row["width"])
        for value, place in zip(keys, shard.find(keys).tolist(), strict=True):
            if place >= 0 and shard.keys[place] == value:
                found[value] = shard.ids(place)
        shard.close()
    return found


def stored_documents(docs: DataFrame, folder: str, vocabulary: str, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Write ``docs`` as a token store in ``folder`` and read every document back from its files."""
    write_token_store(docs, folder, vocabulary, key, text)
    return read_token_store(docs.sparkSession, folder, key, key_type(docs, key))
