"""Ready-to-run jobs over a folder of tables, one function of (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import (context_mixing, language_id, line_dedup, merkle, packing, pseudonyms, repetition,
                            sharding, simhash, viterbi, voronoi_knn, whitening)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _held_out(folds: int, fold: int):
    """Whether a document is kept from learning: by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _whole_vectors(spark: SparkSession, data_dir: str, scale: int, shift: int = 0) -> DataFrame:
    """The embeddings in whole numbers, without those that hold a missing or non-finite value."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long") + shift)
    return table.where(F.col("embedding").isNotNull() & ~bad).select("vec_id", whole.alias("vector"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2,048 tokens."""
    return packing.pack_documents(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language by its text, learnt from two thirds of the labelled documents."""
    docs, held_out = _documents(spark, data_dir), _held_out(3, 1)
    model = language_id.learn_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's repetition figures and whether it repeats itself too much to keep.

    Short repeats may cover a fifth of a text, those of ten words and more a tenth,
    and none may be longer than 50 words.
    """
    found = repetition.measure_repetition(_documents(spark, data_dir))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    fine = (10 * F.col("covered_words") <= F.col("n_words")) & (F.col("longest_repeat") <= 50)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & fine).alias("kept"), "covered_words",
                        "longest_repeat")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings, by inner product, of every hundredth one."""
    vectors = _whole_vectors(spark, data_dir, 1024)
    return voronoi_knn.nearest_by_product(vectors, vectors.where("vec_id % 100 = 0"))


def viterbi_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives back its text."""
    docs = _documents(spark, data_dir)
    return viterbi.encode_documents(docs)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learnt from six sevenths of the documents."""
    held_out = _held_out(7, 2)
    scores = context_mixing.score_texts(_documents(spark, data_dir), ~held_out)
    return scores.withColumn("held_out", held_out)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymize(_documents(spark, data_dir), pseudonyms.key_of(spark))


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with only the first of similar lines left in the whole corpus."""
    return line_dedup.drop_repeated_lines(_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_documents(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         "component_id")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a hash tree, and whether a copy received in part altered proves true.

    The altered copies stand for a faulty transfer: one document in seven has a
    character count that is one too high.
    """
    def leaf(n_chars):
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.col("n_chars")
    manifest = merkle.dataset_manifest(_documents(spark, data_dir).select(
        F.col("doc_id").alias("key"), F.col("lang").alias("part"), leaf(n_chars).alias("leaf"),
        leaf(F.when(altered, n_chars + 1).otherwise(n_chars)).alias("claim")))
    return manifest.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"),
        merkle.climb(F.col("path"), F.col("claim")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's first 32 whitened components."""
    found = whitening.whiten(_whole_vectors(spark, data_dir, 64, 1_000_000))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
