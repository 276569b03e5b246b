"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept, and its result is written
as Parquet before the next begins, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.decontamination import without_leaks
from cartlens.llm.frames import filter_rows, rewrite_texts
from cartlens.llm.language_id import is_language, language_samples
from cartlens.llm.packing import packed_documents
from cartlens.llm.secret_scan import redact
from cartlens.llm.simhash import near_duplicates
from cartlens.llm.tokens import vocabulary
from cartlens.session import materialize


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language; texts without letters or that fit no known language go."""
    samples = language_samples(docs)
    return filter_rows(docs, "text", lambda text: is_language(text or "", samples))


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, the one with the smallest ID, of every group of near duplicates.

    Rows are told apart by a stored number, so repeated and null IDs are rows like any other;
    a row without an ID is kept only where its group has no ID at all.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicates(numbered, row).select(row, "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))
    kept = (groups.join(numbered.select(row, "doc_id"), row).groupBy("component_id")
            .agg(first.alias("first")).select(F.col("first")[row].alias(row)))
    return numbered.join(kept, row, "left_semi").select(docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their secrets masked; ``n_chars``, where there is one, follows the new text."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    masked = rewrite_texts(docs, "text", lambda text: redact(text, ranks))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents in sequences of at most 1,024 tokens."""
    return packed_documents(docs, vocabulary())


STAGES = [
    ("language identification", identified),
    ("near duplicates", deduplicated),
    ("benchmark decontamination", decontaminated),
    ("secret scan", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
