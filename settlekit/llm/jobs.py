"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm import byte_bpe, html_text, language_codes, passage_quality, phrase_index, quality_rules, simhash, url_filters, vector_codes
from settlekit.sources.tables import read_table

# Parts of the web that the crawl takes or leaves as a whole, whatever the URL patterns say.
CRAWL_RULES = (
    url_filters.DomainRule("allow", "com"),
    url_filters.DomainRule("block", "example.com", "/en/"),
    url_filters.DomainRule("allow", "www.example.com", "/en/"),
    url_filters.DomainRule("block", "net", "/es/"),
    url_filters.DomainRule("block", "net", "/fr/"),
)


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The byte-level rank file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _held_out(parts: int, part: int) -> Column:
    """True for the documents kept out of training: one in ``parts``, by a checksum of the id; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_codes.train_language_model(docs.where(~_held_out(4, 2)))
    found = language_codes.identify_languages(docs, model)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = passage_quality.train_passage_model(docs, labels.where(~_held_out(5, 0)))
    scored = passage_quality.score_quality(docs, model)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", "predicted")


def rule_quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and rule verdict of every document."""
    return quality_rules.apply_quality_rules(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document, over three-word shingles and at most three differing bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(rank_file(tokenizer_dir))
    encoded = byte_bpe.encode_corpus(read_table(spark, tables_dir, "documents"), ranks, byte_bpe.PATTERN, decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words that occur in benchmark passages, and the items concerned."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = phrase_index.find_contamination(docs, benchmark)
    items = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", items, "contaminated")


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"), html_text.train_extractor(spark))


def url_verdicts_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl takes or leaves every page, by domain rules and URL patterns."""
    return url_filters.judge_urls(read_table(spark, tables_dir, "pages"), CRAWL_RULES)


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every embedding, with a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"))
    numbers = "" if books is None else ",".join(map(str, books.ravel().tolist()))
    digest = F.lit(hashlib.sha256(numbers.encode()).hexdigest())
    return coded.select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
