"""Jobs that run each operator over the tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import capacity_packing, context_tree, curve_packing, decontamination, filter_audit, importance_sampling, line_dedup
from shoplake.llm import pivot_index, prefix_forest, sharding, simhash, suffix_dedup, toxicity
from shoplake.llm.tables import read_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how many of its words lie in a ten-word benchmark window, and a digest of the items found."""
    hits = decontamination.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over three-word shingles and its group of near duplicates within two bits."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its expected toxicity grade and whether it would be rejected."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_on_labels(docs, toxicity.severity(read_table(spark, data_dir, "labels")))
    return toxicity.toxicity_scores(docs, model).select("doc_id", "severity", (F.col("severity") >= 0.5).alias("rejected"))


def repeated_line_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the blocks of lines that an earlier document holds."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def curve_ordered_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens along a space-filling curve; one row per piece of a document."""
    pieces = curve_packing.pack_along_curve(read_table(spark, data_dir, "documents"), length=2048)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, equal texts side by side."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select(
        "doc_id",
        F.xxhash64("text").alias("key"),
        F.col("doc_id").cast("long").alias("tie"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = sharding.assign_shards(rows, shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tightly_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into rows of 2048 token ids with segment bounds and positions."""
    return capacity_packing.pack_by_capacity(read_table(spark, data_dir, "documents"), length=2048)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates of the same label, its group, and whether it represents it."""
    found = pivot_index.linked_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability under a byte model and under word frequencies, learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    return context_tree.score_texts(docs, held_out=F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another one."""
    return suffix_dedup.shared_passages(read_table(spark, data_dir, "documents"), min_words=50)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return prefix_forest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its weight towards the benchmark's words, and its rank in a weighted draw of a tenth."""
    return importance_sampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=10)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source in every order, and each filter's Shapley share."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
