"""From raw documents to token ids for training: filter, deduplicate, mix, encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  ``run``
writes every stage's result as Parquet and gives it to the next one, so that a
lost executor or a failed stage never costs more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deliveryscope.llm.byte_bpe import encode_texts
from deliveryscope.llm.curriculum import training_order
from deliveryscope.llm.jobs import BYTE_BPE_RANKS, tokenizer_path
from deliveryscope.llm.languages import keep_known_languages, learn_languages
from deliveryscope.llm.near_duplicates import drop_near_duplicates
from deliveryscope.llm.storage import Stored, with_stored_order
from deliveryscope.llm.toxicity import drop_toxic, fit_toxicity
from deliveryscope.session import prepare


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the ``labels`` table does not find toxic."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the corpus's own languages; texts without letters go."""
    return keep_known_languages(docs, learn_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix in training order; a document comes as often as its source's weight asks for."""
    return training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the stored mix, and its place in training as ``training_row`` (0, 1, 2, ...)."""
    return encode_texts(with_stored_order(docs, "training_row"), tokenizer_path(BYTE_BPE_RANKS), keep=("doc_id", "lang", "source", "training_row"))


STAGES = [
    ("toxicity", remove_toxic),
    ("languages", keep_languages),
    ("near duplicates", deduplicate),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the encoded mix.

    Readers of stored tables get rows in any order; sorting by ``training_row`` gives the training order.
    """
    docs, last = prepare(spark).read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        result = Stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
        if last:
            last.drop()
        docs, last = result.df, result
    return docs
