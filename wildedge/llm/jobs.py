"""The corpus operations over a folder of Parquet tables.

Each function takes a session and the folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``pages.parquet``. Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wildedge.llm import language, licences, mixing, neardup, neighbours, packing, quality, urls, warc, wordpiece

#: Sites and parts of sites that are always taken, or never.
SITE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken when sources are mixed by weights 1, 2 and 3 in turn."""
    return mixing.mix(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id 20 divides."""
    return neighbours.every_nth_neighbours(_table(spark, data_dir, "embeddings"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word-piece tokens of every document."""
    return wordpiece.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return neardup.near_duplicates(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What web archives of all pages hold, after normalising and reading them back."""
    return warc.archive_pages(_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge(_table(spark, data_dir, "documents"))


def licence_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents state."""
    return licences.find_licences(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed, by rules for its address or else by the reputation of its host."""
    return urls.judge_pages(_table(spark, data_dir, "pages"), SITE_RULES)
