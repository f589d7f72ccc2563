"""The text, url and vector operators applied to whole tables, with production parameters."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm import byte_bpe, conversation_trie, fill_in_middle, jaccard_join, language_mix, licence_scan
from medallion.llm import personal_data, piece_counts, secret_scan, source_mix, topk_search, url_rules, vector_links

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and which documents exceed a context of 4,096."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    return piece_counts.count_tokens(documents, tokenizer_file("piece_bpe_32k.model"))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to fetch or drop by their url.

    A page's path ends in the number of the document taken from it, so the labels
    of documents tell which urls were bad: toxic text, or text of low quality.
    """
    pages = _table(spark, tables, "pages").select("page_id", "url")
    number = F.regexp_extract(url_rules.path_of(F.col("url")), r"/([0-9]{1,18})[^/]*/?$", 1)
    labels = _table(spark, tables, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked"))
    labelled = pages.withColumn("doc_id", number.try_cast("long")).join(labels, "doc_id").select("url", "blocked")
    judged = url_rules.judge_urls(pages, labelled, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "rule_confidence")


def document_encoding_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    return byte_bpe.round_trip_digests(documents, tokenizer_file("byte_bpe_50k.tiktoken"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document states."""
    return licence_scan.scan_licences(_table(spark, tables, "documents").select("doc_id", "text"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    documents = _table(spark, tables, "documents").select("doc_id", "text", "source")
    mix = source_mix.queue_documents(documents, SOURCE_WEIGHTS)
    taken = F.aggregate("mix.copies", F.lit(0).cast("long"), lambda total, copy: total + copy["taken"])
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector, in whole 256ths."""

    def whole(x: Column) -> Column:
        return F.floor(x.cast("double") * 256).cast("double")

    vectors = _table(spark, tables, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(finite).select("vec_id", F.transform("embedding", whole).alias("vector"))
    return topk_search.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def vector_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors of one label that are nearly the same."""
    return vector_links.link_vectors(_table(spark, tables, "embeddings"), cosine=0.93)


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share most of their five-word sequences."""
    return jaccard_join.similar_components(_table(spark, tables, "documents"), n=5, percent=80)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    written = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.coalesce(F.array_join(written, ","), F.lit(""))


def _span_columns(kinds: Iterable[str]) -> list[Column]:
    """The number of base spans of each kind, a digest of them, and all spans."""
    base = F.filter("spans", lambda span: span["base"])
    counts = [
        F.coalesce(F.size(F.filter(base, lambda span: span["kind"] == kind)), F.lit(0)).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    return [*counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")]


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the well-formed spans, and all spans."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents)
    ids = documents.select("doc_id", F.xxhash64("text").alias("text_id"))
    return ids.join(found, "text_id", "left").select("doc_id", *_span_columns(personal_data.WELL_FORMED))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the named ones, and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_span_columns(secret_scan.NAMED))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = _table(spark, tables, "documents").withColumn("held_out", held_out)
    model = language_mix.learn_languages(documents.where(~held_out))
    return language_mix.identify_languages(documents.select("doc_id", "held_out", "text"), model)


def fill_in_middle_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its middle moved to the end: where it was cut, and digests of the result and of the text rebuilt from it."""
    moved = fill_in_middle.fill_in_middle(_table(spark, tables, "documents").select("doc_id", "text"))
    output, form = F.col("output"), F.col("form")
    digests = [F.sha2(output, 256).alias("output_sha256"), F.sha2(fill_in_middle.restored(output, form), 256).alias("restored_sha256")]
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def shared_conversation_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """The prefixes that conversations share, where groups of twenty open with up to three turns of their first one."""
    own = F.col("conv_id")
    return conversation_trie.conversation_trie(
        _table(spark, tables, "conversations"), opening_of=own - own % 20, opening_length=F.crc32(own.cast("string")) % 4
    )
