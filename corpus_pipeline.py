"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is stored before
the next stage reads it. All stages but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.llm import mixing, packing, pseudonyms, simhash, toxicity
from revtrend.llm.corpus import load_documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain rejects go."""
    return toxicity.without_toxic(spark, docs, toxicity.load_labels(spark, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each SimHash group stays."""
    return simhash.keep_first_of_group(spark, docs, shingle_words=3, max_bits=3)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data become pseudonyms."""
    replaced = pseudonyms.pseudonymize(docs, pseudonyms.pseudonym_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources reach their target sizes; a document taken twice is there twice."""
    return mixing.mixed(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 2048 tokens."""
    return packing.pack(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents."""
    docs = load_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
