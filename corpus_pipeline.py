"""Preparing a corpus of documents for training, stage by stage.

Each stage takes the documents that the last one kept and returns those it
keeps, in the same columns; the last one returns token ids instead of texts.
Between stages the documents are written as Parquet to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway.llm import decontamination, near_duplicates, private_data, quality, tokens
from tollway.llm.tables import read_table
from tollway.session import work_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality.judge_documents(docs).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies; of repeated rows, one."""
    groups = near_duplicates.group_documents(docs).where("kept").select("doc_id").distinct()
    with_id = docs.dropDuplicates(["doc_id"]) if _repeats_ids(docs) else docs
    kept = with_id.join(groups, "doc_id", "left_semi")
    return kept.unionByName(docs.where("doc_id is null"))


def _repeats_ids(docs: DataFrame) -> bool:
    return bool(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").head(1))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = decontamination.find_items(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("items") == 0).select(*docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return private_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents as token ids."""
    encoded = tokens.encode_texts(docs, tokens.model_path(), drop_text=True)
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("private_data", redact_private_data),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a folder of tables after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = work_folder(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
