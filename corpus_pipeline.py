"""From raw documents to packed training sequences.

Five stages, each over everything the one before it kept: drop texts in no
known language, drop exact copies, keep one document of each group of near
duplicates, sample sources and languages to even weights, and pack the rest
into sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiolake.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from audiolake.llm.batches import filter_by
from audiolake.session import store
from audiolake.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones; those without letters go too."""
    models = language_id.fit_languages(docs)
    return filter_by(docs, ["lang_pred", "lang_score", "lang_rejected"],
                     lambda d: language_id.identify_languages(d, models), "NOT lang_rejected")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per text, the one with the smallest id."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group that shares 80 % of its five-word shingles."""
    return jaccard_join.drop_similar(docs, words=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The largest sample in which sources and languages weigh more evenly, at least half of all tokens."""
    return filter_by(docs, ["tokens", "draw", "probability", "sampled"],
                     lambda d: mixing.mix_to_targets(mixing.weigh(d), at_least=True), "sampled")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of at most 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", without_near_duplicates),
    ("mixing sources to target weights", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each result stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, sf_dir), f"corpus-stage-{number}")
    return docs
