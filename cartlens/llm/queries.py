"""The text operators bound to the tables of a data folder, with production parameters."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.context_mixing import score_texts
from cartlens.llm.decontamination import leaked_items
from cartlens.llm.frames import key_type, keyed_texts, map_rows, new_shared_folder
from cartlens.llm.language_id import fold, language_samples, predict_language
from cartlens.llm.license_scan import license_digests, license_notices
from cartlens.llm.packing import packed_documents
from cartlens.llm.repeated_text import without_repeats
from cartlens.llm.secret_scan import KINDS, find_secrets
from cartlens.llm.simhash import near_duplicates
from cartlens.llm.token_store import stored_documents
from cartlens.llm.tokens import vocabulary


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum, read back from a newly written token store."""
    return stored_documents(documents(spark, data_dir), new_shared_folder(spark, "token-store"), vocabulary())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return packed_documents(documents(spark, data_dir), vocabulary())


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = fold("doc_id", 4) == 2
    found = predict_language(docs, language_samples(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that differ in at most two bits."""
    return near_duplicates(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark items."""
    return leaked_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those found by form, and all spans."""
    docs, ranks = documents(spark, data_dir), vocabulary("byte_bpe_50k.tiktoken")

    def joined(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        found = [find_secrets(t.as_py(), ranks) for t in batch[1]]
        formed = [[s for s in spans if s[1] < 3] for spans in found]
        counts = {f"n_{name}": [sum(s[1] == kind for s in spans) for spans in formed]
                  for kind, name in enumerate(KINDS[:3])}
        return {"doc_id": batch[0].to_pylist(), **counts, "spans": [joined(s) for s in found],
                "base_sha256": [hashlib.sha256(joined(s).encode()).hexdigest() for s in formed]}

    return map_rows(keyed_texts(docs, "doc_id", "text"), run,
                    f"doc_id {key_type(docs, 'doc_id')}, n_assign long, n_access long, n_hex long, "
                    "base_sha256 string, spans string")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_digests(license_notices(documents(spark, data_dir)))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once, as a digest."""
    return without_repeats(documents(spark, data_dir)).withColumn("kept", F.sha2("kept", 256)).withColumnRenamed(
        "kept", "kept_sha256")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a tenth is held out, and a tenth tunes the mixer."""
    part = fold("doc_id", 10)
    scores = score_texts(documents(spark, data_dir),
                         F.when(part == 0, "held out").when(part == 1, "tune").otherwise("learn"))
    return scores.select("doc_id", (F.col("role") == "held out").alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")
