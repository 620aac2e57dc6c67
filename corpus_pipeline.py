"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the stage before it kept. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.llm.language_id import held_out, identified, train_language_model
from beanline.llm.mixing import mix_documents
from beanline.llm.near_duplicates import drop_near_duplicates
from beanline.llm.packing import pack_documents
from beanline.llm.personal_data import mask_personal_data, train_field
from beanline.llm.tokens import default_tokenizer
from beanline.sources import write_intermediate


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays unclear."""
    return identified(docs, train_language_model(docs.where(~held_out())))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words."""
    return drop_near_duplicates(docs, least_percent=80, shingle_words=5)


def mask_people(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = mask_personal_data(docs, train_field(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Give every piece of every document its place in a sequence."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_people),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read by the next stage."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_intermediate(stage(spark, docs, base_dir), "stage")
    return docs
