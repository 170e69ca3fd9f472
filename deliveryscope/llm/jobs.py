"""One function per query, taking ``(spark, base_dir)``; ``base_dir`` holds the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare, scratch_path
from .byte_bpe import encode_texts
from .collocations import collocations
from .curriculum import mix_sources
from .exact_search import top_inner_products
from .languages import identify_languages, learn_languages
from .near_duplicates import near_duplicates
from .repeated_passages import remove_repeated_passages
from .sharding import balanced_shards
from .token_files import read_tokens, write_tokens
from .toxicity import fit_toxicity, fold, score_toxicity
from .vector_duplicates import link_vectors
from .warc import read_archives, write_archives

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_BPE_MODEL = "byte_bpe_50k.json"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{base_dir}/{name}.parquet")


def byte_bpe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary, decode it again, and return digests of both."""
    docs = _table(spark, base_dir, "documents")
    return encode_texts(docs, tokenizer_path(BYTE_BPE_RANKS), outputs=("n_tokens", "ids_sha256", "decoded_sha256"))


def token_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, read the files back, and return the place and checksum of each."""
    docs = _table(spark, base_dir, "documents")
    folder = scratch_path(spark, "tokens")
    write_tokens(docs, tokenizer_path(BYTE_BPE_MODEL), folder)
    return read_tokens(spark, folder, outputs=("ids_crc32",))


def source_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, in the order in which training first meets them."""
    mixed = mix_sources(_table(spark, base_dir, "documents"))
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def top_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = _table(spark, base_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def shards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty shards of equally many documents, with equal texts kept together."""
    placed = balanced_shards(_table(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by models that learn from two thirds of them."""
    docs = _table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def page_archives_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives, read those back, and describe each record."""
    folder = scratch_path(spark, "archives")
    write_archives(_table(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between near-equal vectors of the same label, and the components they form."""
    return link_vectors(_table(spark, base_dir, "embeddings"))


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that learns from four fifths of the labels."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    found = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")


def collocations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than by chance."""
    return collocations(_table(spark, base_dir, "documents"))


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is left without passages of earlier documents, and a digest of the rest."""
    cut = remove_repeated_passages(_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
