"""From raw documents to token ids for training, in five stages.

Each stage takes what the one before it kept, written as Parquet, and returns a
DataFrame with the columns of ``documents``; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm import byte_bpe, jaccard_join, language_mix, personal_data, source_mix
from medallion.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from medallion.sources.tables import stage


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language: those that are null, empty or have no letters.

    Where no document has a known language, all that have letters stay.
    """
    model = language_mix.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_mix.identify_languages(docs, model, keep=True)
    return judged.where(F.col("lang_pred") != language_mix.UNDETERMINED).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its five-word sequences."""
    return jaccard_join.without_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and credentials in the texts by their kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources have their target weights, in the order of training."""
    return source_mix.mix_documents(docs, SOURCE_WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to the same text."""
    return byte_bpe.encode_documents(docs.select("doc_id", "source", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language ID", keep_languages),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", redact_personal_data),
    ("mixing sources", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), "corpus")
    return docs
