"""The training-corpus pipeline: five stages from raw documents to token ids.

Every stage works on all that the one before it kept. Its result is written as Parquet and
read again as the next stage's documents, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm import byte_bpe, language_codes, passage_quality, phrase_index, simhash
from settlekit.llm.jobs import rank_file
from settlekit.session import scratch_path
from settlekit.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the passage classifier takes for bad."""
    model = passage_quality.train_passage_model(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    scored = docs.withColumn("__score", model.column("text"))
    return scored.where(F.col("__score") >= passage_quality.ACCEPT).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    model = language_codes.train_language_model(read_table(spark, sf_dir, "documents"))
    found = docs.withColumn("__language", model.column("text"))
    return found.where(F.col("__language.lang_pred") != language_codes.UNDETERMINED).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest doc_id, then the smallest text digest.

    Texts are told apart by id and content, so different texts under one id, or without any,
    are only dropped for a near duplicate. Rows without doc_id come last.
    """
    key = F.struct(F.col("doc_id").isNull().alias("late"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text"))
    keyed = docs.withColumn("__key", key)
    groups = simhash.near_duplicates(keyed, shingle_words=3, max_bits=3, id_col="__key")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__key")).distinct()
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage of ten words or more, or a whole shorter item.

    Each text is judged by itself, whatever other rows share its doc_id.
    """
    keyed = docs.withColumn("__key", F.sha2("text", 256))
    found = phrase_index.find_contamination(keyed, read_table(spark, sf_dir, "benchmark"), id_col="__key")
    bad = found.where("contaminated").select(F.col("doc_id").alias("__key")).distinct()
    return keyed.join(bad, "__key", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document and the number of bytes they decode to."""
    ranks = byte_bpe.read_ranks(rank_file())
    encoded = byte_bpe.encode_corpus(docs, ranks, byte_bpe.PATTERN, decode=True)
    return encoded.select("doc_id", "n_tokens", "tokens", F.octet_length("decoded").cast("long").alias("n_bytes"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir`` and return what the last one makes."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
