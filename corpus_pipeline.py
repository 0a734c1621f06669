"""From raw documents to packed training sequences, in four stages.

``documents`` has doc_id, text, lang, source and n_chars.  Each stage takes the
documents that the one before it kept; ``run`` writes them as Parquet in between,
so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.covering_simhash import near_duplicate_groups
from pluvio.llm.language_profiles import identify, learn_profiles
from pluvio.llm.queries import pack_texts
from pluvio.llm.source_mix import mixed_documents
from pluvio.session import stored_table
from pluvio.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter, and give the others the language found.

    Without usable labels no language can be learned; the others are then all ``und``.
    """
    languages = learn_profiles(docs.select("text", "lang"))
    found = identify(docs, languages).where("has_letters")
    return found.select(*(F.col("lang_pred").alias(c) if c == "lang" else F.col(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows are told apart by a number of their own, so missing or repeated doc_ids don't matter.
    """
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    numbered = stored_table(numbered, "numbered_documents")
    groups = near_duplicate_groups(numbered.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words=3, radius=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return numbered.join(first, "row").select("doc.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take sources by weight, repeating whole documents up to twice."""
    return mixed_documents(docs, weights=(3, 1, 2), share=1.5, max_repeat=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokens of all documents, packed into sequences."""
    return pack_texts(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources to target weights", mix_by_weight),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored_table(stage(spark, docs, folder), "corpus_pipeline/" + name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
