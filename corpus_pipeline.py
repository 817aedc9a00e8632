"""From raw documents to token ids for training: five stages, each over all that the one
before it kept.

Quality rules drop broken texts; lines that repeat across documents stay in the first only;
one document of each near-duplicate group stays; sources are repeated or thinned to their
target weights; the mix is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargotally.llm.bpe import encode_documents, tokenizer_definition
from cargotally.llm.common import corpus_table, stored
from cargotally.llm.line_dedup import without_repeated_lines
from cargotally.llm.mixing import mixed
from cargotally.llm.quality import passing
from cargotally.llm.simhash import one_per_group


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return passing(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_repeated_lines(docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return encode_documents(docs, tokenizer_definition())


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_near_duplicate),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage
    reads it."""
    docs = corpus_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline-stage")
    return docs
