"""The operators applied to whole tables of a corpus folder.

Each job is a function of the session and the folder that holds the Parquet tables.
"""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm import (bpe, embedding_duplicates, fingerprints, html_text, language_id, lexical_search, mixing, neighbours, quality,
                           simhash, token_alignment, token_shards, toxicity)
from registrar.llm.tables import labelled_sample, remove, stored
from registrar.session import checkpoint_dir

#: Words lie between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> F.Column:
    """Fold of a document: the checksum of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that taught nothing.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(fold(4) != 2))
    found = docs.select("doc_id", (fold(4) == 2).alias("held_out"), model.predict_column(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def tokenizer_at(path: str | None) -> bpe.Tokenizer:
    return bpe.Tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    ``tokenizer`` is the tokenizer file; the default is ``word_bpe_49k.json`` in TOKENIZER_DIR.
    """
    model = tokenizer_at(tokenizer)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ids = docs.select("doc_id", model.encode_column(F.col("text")).alias("ids"))
    return ids.select("doc_id", "ids", model.decode_column(F.col("ids")).alias("decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels.

    ``held_out`` marks the third that taught nothing; ``predicted`` is 1 from a score of 0.7.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(fold(3) != 1)
    model = toxicity.fit(labelled_sample(docs, labels, "toxic", 1500), label_col="label")
    return docs.select("doc_id", (fold(3) == 1).alias("held_out"), model.score_column(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood that each document is of good quality, and whether to keep it."""
    docs = table(spark, folder, "documents")
    model = quality.fit(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", model.score_column(F.col("text"), F.col("source"), F.col("lang")).alias("score"))
    return scored.withColumn("keep", F.col("score") >= 0.5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, folder, "pages")
    costs = html_text.learn_costs(pages)
    texts = pages.select("page_id", "url", html_text.main_text_column(F.col("html"), costs).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document, repeats counted."""
    docs = table(spark, folder, "documents").select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("words"))
    return mixing.mix(docs, F.col("words")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), F.col("row.source").alias("source"), "copies")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited text ends in the beginning of the next document (by descending id) instead of its own
    last third.  ``near_edited`` and ``near_next`` are the likeness of a document's fingerprint to those of
    its edited text and of the next document.
    """
    order = Window.partitionBy("part").orderBy("guest", F.desc("id"), "text")
    docs = fingerprints.with_next(table(spark, folder, "documents")).withColumn("row", F.row_number().over(order)).withColumn(
        "next", F.coalesce(F.lead("text").over(order), F.lit("")))
    cut = F.floor(F.length("text") / 3).cast("int")
    docs = docs.withColumn("edited", F.concat(F.expr("left(text, length(text) - int(floor(length(text) / 3)))"), F.substring("next", F.lit(1), cut)))
    both = docs.select("part", "row", F.posexplode(F.when(F.col("guest"), F.array("text")).otherwise(F.array("text", "edited"))).alias("edition", "text"))
    found = fingerprints.fingerprints(both, ["part", "row", "edition"]).groupBy("part", "row").agg(
        F.first(F.when(F.col("edition") == 0, F.col("fingerprint")), ignorenulls=True).alias("own"),
        F.first(F.when(F.col("edition") == 1, F.col("fingerprint")), ignorenulls=True).alias("changed"))
    facts = docs.select("part", "row", "guest", "id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    rows = facts.join(found, ["part", "row"], "left").withColumn("following", F.lead("own").over(Window.partitionBy("part").orderBy("row")))
    text = lambda c: F.coalesce(F.array_join(F.transform(c, lambda x: F.lpad(F.lower(F.hex(x)), 6, "0")), ""), F.lit(""))
    return rows.where("not guest").select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", text(F.col("own")).alias("fingerprint"), text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"), fingerprints.likeness(F.col("own"), F.col("following")).alias("near_next"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows nearest to every twentieth row of the embeddings."""
    rows = table(spark, folder, "embeddings")
    return neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), count=20)


def training_shards(spark: SparkSession, folder: str, target: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents in training order, and list the sequences.

    An id takes two bytes, and the first id beyond the tokenizer's own ends a document.  ``target`` is the
    folder for the shards; the default is the checkpoint folder.  ``tokenizer`` is as in ``document_tokens``.
    """
    model = tokenizer_at(tokenizer)
    docs = table(spark, folder, "documents").select("doc_id", model.encode_column(F.col("text"), width=2).alias("ids"))
    encoded, path = stored(docs, "encoded")  # the shards read it twice
    sequences, _ = stored(token_shards.write_shards(encoded, target or checkpoint_dir(spark), width=2, end_id=model.end_id), "sequences")
    remove(spark, path)
    return sequences


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how usual the pairs of tokens are that they link.

    ``tokenizers`` is the folder with ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; the default is TOKENIZER_DIR.
    ``groups_sha256`` is empty for documents without tokens.
    """
    place = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = table(spark, folder, "documents").select("doc_id", "text")
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    found = token_alignment.align(docs, os.path.join(place, "byte_bpe_50k.json"), os.path.join(place, "piece_bpe_32k.model"), keep=digest)
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with the same label and a cosine of 0.93 or more."""
    found = embedding_duplicates.near_duplicates(table(spark, folder, "embeddings"), least=0.93)
    return found.withColumnRenamed("id", "vec_id")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), count=10)
