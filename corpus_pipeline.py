"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it kept and is stored before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.language_id import detect_languages, learn_languages
from cardwatch.llm.packing import pack_documents
from cardwatch.llm.privacy import sanitise
from cardwatch.llm.repeated_passages import cut_repeats
from cardwatch.llm.similarity_join import link_similar
from cardwatch.session import new_work_dir

LEAST_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those where the known languages together explain
    less than half the words. Without labels to learn from, all documents with letters stay."""
    languages, model = learn_languages(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = detect_languages(docs, languages, model)
    return found.where(F.col("explained") >= LEAST_SHARE).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id in every group of near duplicates, and one row of it
    if it was delivered several times. Different texts under the same id all stay."""
    copies = link_similar(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold, and drop documents of nothing else."""
    cut = cut_repeats(docs).where((F.col("n_removed") < F.col("n_words")) | (F.col("n_words") == 0))
    return _with_length(cut).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and the words that disclose it."""
    return _with_length(sanitise(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids into sequences of the sources' own proportions."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("similarity_join", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
