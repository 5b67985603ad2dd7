"""Prepare a document corpus for training: filter, deduplicate, mix and pack it.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last return the
columns of ``documents``. ``run`` writes every stage's result as Parquet and reads it back for the
next one, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import lines, mixing, packing, quality, similar
from quoteflow.session import fresh_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good_documents(docs, read_table(spark, folder, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that an earlier document has."""
    return lines.drop_shared_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of similar ones."""
    groups = similar.similar_documents(docs)
    repeats = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that interleaves sources at their target shares."""
    return mixing.in_mixed_order(docs, mixing.tempered_shares(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences, in the order of the files that hold them.

    Spark reads large files first, so the order is restored from file names and row numbers.
    Sorting the sequences by ``position`` gives the order of the corpus.
    """
    # Names have at least five digits, so their text sorts wrongly from 100,000 files on.
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    placed = docs.select("*", number.alias("__file"), F.col("_metadata.file_name").alias("__name"), F.col("_metadata.row_index").alias("__row"))
    ordered = placed.repartitionByRange("__file", "__name", "__row").sortWithinPartitions("__file", "__name", "__row")
    return packing.pack_documents(ordered).withColumn("position", F.monotonically_increasing_id())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    out = fresh_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
