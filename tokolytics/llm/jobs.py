"""Corpus jobs, each on the tables of one folder with the settings used in production."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tokolytics
from tokolytics.llm import (
    collocations,
    embeddings,
    language_id,
    language_model,
    mixing,
    packing,
    quality,
    simhash,
    substring_dedup,
    token_count,
    url_filter,
)
from tokolytics.llm.words import word_count

# Weights that the sources take in turn, and the mix's size as a share of all words.
SOURCE_WEIGHTS, MIX_SHARE = (5, 2, 1), 1.5
SEQUENCE_TOKENS, END_ID = 1024, 2
# Host, path and verdict of the web addresses to allow or block.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]

_shipped: set[str] = set()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table; the package goes along to executors that do not have it installed."""
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        package = os.path.dirname(os.path.abspath(tokolytics.__file__))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), "tokolytics"), "zip",
                                      os.path.dirname(package), os.path.basename(package))
        spark.sparkContext.addPyFile(archive)
        _shipped.add(app)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary: doc_id, n_tokens."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", token_count.token_count(spark, F.col("text"), token_count.read_pieces()).alias("n_tokens"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from every document."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.score_documents(table(spark, folder, "documents"), held_out)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of equal label, their groups, and which one of each to keep."""
    found = embeddings.near_duplicate_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the rules allow or block every page's address."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of a fixed length."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), packing.read_tokenizer(), END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat elsewhere, and a digest of the others."""
    docs = table(spark, folder, "documents").withColumn("n_words", word_count(F.col("text")))
    left = substring_dedup.remove_repeats(docs)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", (F.col("n_words") - word_count(F.col("text"))).alias("n_removed"),
                       F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is kept."""
    return quality.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words belong together."""
    return collocations.collocations(table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, told by a network that learns from three quarters of the labelled documents."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(docs, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
