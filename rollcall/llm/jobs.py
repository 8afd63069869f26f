"""The corpus jobs by name, each a function of ``(spark, folder)`` over the folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read
from .decontaminate import find_benchmark_text
from .language import identify_languages
from .lines import remove_shared_lines
from .mixing import mix_documents
from .quality import judge_documents
from .repeats import remove_repeats
from .resampling import resample
from .scoring import score_documents
from .setjoin import link_documents
from .sharding import shard_documents
from .simhash import near_duplicates
from .toxicity import score_toxicity
from .whitening import whiten


def _id_digit(modulus: int):
    """Remainder of the CRC-32 of the document id as text, which splits documents into fixed parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document: 64 MiB of text at most in each."""
    docs = read(spark, folder, "documents")
    return shard_documents(docs).select("doc.doc_id", "n_bytes", "shard", "shard_bytes")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near duplicates."""
    found = near_duplicates(read(spark, folder, "documents"), keep=["doc_id"])
    return found.select("doc.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the document and host rules keep it."""
    return judge_documents(read(spark, folder, "documents"), keep=["doc_id"]).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a model trained on nine tenths of them."""
    scored = score_documents(read(spark, folder, "documents"), train=_id_digit(10) != 0, keep=["doc_id"])
    return scored.select("doc.doc_id", *scored.columns[1:]).select(
        "doc_id", F.coalesce(_id_digit(10) == 0, F.lit(True)).alias("held_out"), *scored.columns[1:])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of what is left."""
    return remove_repeats(read(spark, folder, "documents"), keep=["doc_id"]).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes from every document, and where its first use stands in training."""
    return mix_documents(read(spark, folder, "documents"), keep=["doc_id"]).select(
        "doc.doc_id", "size", "source_size", "target", "taken", F.get("passes", F.lit(0))["position"].alias("position")).orderBy("position", "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items stand verbatim in every document, and how many of its words they cover."""
    found = find_benchmark_text(read(spark, folder, "documents"), read(spark, folder, "benchmark"), keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.col("matches.item")))
    return found.select("doc.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, with the evidence it rests on."""
    found = identify_languages(read(spark, folder, "pages"), read(spark, folder, "documents"), keep=["page_id"])
    return found.select("doc.page_id", *found.columns[1:])


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    scored = score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"), train=_id_digit(4) != 2, keep=["doc_id"])
    return scored.select("doc.doc_id", "score").select(
        "doc_id", F.coalesce(_id_digit(4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line blocks that an earlier document has too."""
    return remove_shared_lines(read(spark, folder, "documents"), keep=["doc_id"]).select(
        "doc.doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "kept")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles share 80 % of their union or more."""
    return link_documents(read(spark, folder, "documents"), keep=["doc_id"]).select("doc.doc_id", "n_shingles", "component_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 strongest components of all embeddings, one row for each component."""
    found = whiten(read(spark, folder, "embeddings"), keep=["vec_id"])
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("component", "part")
    return found.select("doc.vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words look like those of the benchmark."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), keep=["doc_id"]).select(
        "doc.doc_id", "n_features", "weight", "score", "rank")
