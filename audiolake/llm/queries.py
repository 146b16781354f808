"""The library's corpus operators over stored tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiolake.llm import (collocations, exact_dedup, fingerprints, jaccard_join, language_id, lm_scoring, mixing,
                           packing, quality, sharding, token_counts, token_files)
from audiolake.llm.sampling import fold
from audiolake.session import materialize, scratch_path
from audiolake.sources.tables import read_table


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Half of all tokens, with the shares of sources and languages evened out."""
    docs = read_table(spark, root, "documents")
    weighed = materialize(mixing.weigh(docs.select("doc_id", "text", "source", "lang")).drop("text"))
    return mixing.mix_to_targets(weighed).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of the same size and mixture of sources."""
    docs = read_table(spark, root, "documents")
    described = docs.select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.interleave_into_shards(described, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, root, "documents"), words=4, percent=85)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token sequences of at most 1024 ids."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    models = language_id.fit_languages(docs.filter(fold("doc_id", 5) != 0))
    found = language_id.identify_languages(docs, models, keep=["doc_id"])
    return found.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprints.edit_fingerprints(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    stats = materialize(quality.with_statistics(docs, keep=["doc_id"]))
    known = labels.filter(fold("doc_id", 5) != 0).select("doc_id", "quality")
    model = quality.fit_quality(stats.join(known, "doc_id"))
    return quality.score_quality(stats, model).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of identical texts; the largest id stays."""
    docs = read_table(spark, root, "documents")
    return exact_dedup.mark_exact_copies(docs.select("doc_id", "text"), keep="largest").drop("text")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens in every document."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return token_counts.count_tokens(docs, keep=["doc_id", "n_bytes"]).withColumn("over_limit", F.col("n_tokens") > 1024)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihoods of all documents, learned from six sevenths of them."""
    docs = read_table(spark, root, "documents")
    scored = lm_scoring.score_documents(docs, fold("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document as read back from token files: its place in the corpus, length and checksum."""
    folder = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return collocations.collocations(read_table(spark, root, "documents"))
