"""The operators applied to whole tables of a folder, as functions of (spark, folder).

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding).  Tokenizer files are looked up
in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import katz_model, language_profiles, source_mix, term_simhash, token_alignment, vector_search, web_archives
from pluvio.llm.covering_simhash import near_duplicate_groups
from pluvio.llm.line_runs import drop_common_lines
from pluvio.llm.sequence_packing import pack, token_pieces
from pluvio.llm.token_shards import read_token_shards, write_token_shards
from pluvio.llm.url_rules import Rule, judge_urls
from pluvio.session import stored_table
from pluvio.sources.tables import read_table

SEQUENCE_TOKENS = 2048
URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(key: str, folds: int) -> Column:
    """A fixed part of the rows for each key, for held-out tests."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def _hex(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0")).alias(fingerprint)


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a Katz model of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold("doc_id", 5) == 1, F.lit(False))
    model = katz_model.train(docs.where(~held_out), order=3)
    scores = katz_model.score(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, radius=3)
    return groups.select("doc_id", _hex("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that holds 150% of all words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("words"))
    mix = source_mix.mix_sources(stored_table(sized, "document_sizes"), F.col("words"), weights=(3, 1, 2), share=1.5, max_repeat=2)
    return mix.select("doc.doc_id", "size", "source_size", "target", "taken")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, written to binary shards and read back."""
    shards = write_token_shards(read_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.json"))
    return read_token_shards(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives in ZIP packages and read back by range."""
    packages = web_archives.write_archives(read_table(spark, folder, "pages"), least_revisit_bytes=100)
    records = web_archives.read_records(web_archives.locate_records(packages))

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, its likeness to an edited copy and to the next, and the documents near it."""
    found = term_simhash.edited_likeness(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", "edited_sha256", _hex("fingerprint"), _hex("edited_fingerprint"), "near_edited", "near_next", "n_near", "first_near")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by profiles of three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    languages = language_profiles.learn_profiles(docs.where(~held_out).select("text", "lang"))
    return language_profiles.identify(docs.select("doc_id", "text"), languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences."""
    return pack_texts(read_table(spark, folder, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """The packed pieces of ``docs``, with a checksum in place of their ids."""
    pieces = token_pieces(docs, _tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored_table(pieces, "token_pieces"), SEQUENCE_TOKENS)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth vector, by inner product of scaled components."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("v", lambda x: F.floor(x * 1024).cast("long"))
    vectors = stored_table(rows.where(F.col("vec_id").isNotNull() & finite).select(F.col("vec_id").alias("id"), whole.alias("vector")), "vectors")
    found = vector_search.top_k(vectors, vectors.where("id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that three or more documents share."""
    kept = drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"), least_docs=3, least_chars=20)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer meet in every document."""
    files = _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model")
    encoded = token_alignment.encoded_pairs(read_table(spark, folder, "documents"), *files)
    counts = stored_table(token_alignment.pair_counts(encoded, *files), "token_pairs")
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = token_alignment.token_groups(encoded, *files).select("row", "doc_id", "n_a", "n_b", "n_groups", digest)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return found.join(token_alignment.link_counts(encoded, counts, *files), "row").select(*columns)
