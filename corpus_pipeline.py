"""Turns the documents of a corpus folder into token ids, in stages.

Each stage takes the session, the documents that its predecessor kept and the corpus folder,
whose ``labels`` teach the classifiers.  All but the last return documents with the columns they came with.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import bpe, mixing, quality, simhash, toxicity
from registrar.llm.jobs import WORD, table
from registrar.llm.tables import labelled_sample, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.fit(docs, table(spark, sf_dir, "labels"))
    return docs.where(model.score_column(F.col("text"), F.col("source"), F.col("lang")) >= 0.5)


def civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.7."""
    taught = labelled_sample(docs.select("doc_id", "text"), table(spark, sf_dir, "labels"), "toxic", 1500)
    model = toxicity.fit(taught, label_col="label")
    return docs.where(model.score_column(F.col("text")) < 0.7)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Documents are told apart by a number of their own, as ids may be null or repeat.
    """
    rows, _ = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered")
    groups = simhash.near_duplicates(rows.select("number", "row.text"), id_col="number", shingle_words=3, max_bits=3)
    return rows.join(groups.where("number = component_id").select("number"), "number", "left_semi").select("row.*")


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of all sources by weight takes them: not at all, once or repeatedly."""
    mix = mixing.mix(docs, F.regexp_count("text", F.lit(WORD))).where("copies > 0")
    return mix.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, by the tokenizer in TOKENIZER_DIR."""
    model = bpe.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return docs.select("doc_id", "source", model.encode_column(F.col("text")).alias("ids"))


STAGES = [
    ("quality", good_documents),
    ("toxicity", civil_documents),
    ("near-duplicates", distinct_documents),
    ("mix", mixed_documents),
    ("tokens", document_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = stored(stage(spark, docs, sf_dir), name)
    return docs
