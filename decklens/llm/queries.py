"""Queries that run the corpus operators with default parameters on a directory of `documents`, `labels` and `benchmark`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.decontamination import flag_contamination
from decklens.llm.documents import in_fold, read_corpus_table, repartition_if_needed
from decklens.llm.katz import fit_katz, score_documents
from decklens.llm.language import identify_language, fit_prototypes
from decklens.llm.mixing import plan_mix, assign_cyclic_weights
from decklens.llm.near_duplicates import near_duplicate_groups
from decklens.llm.quality import score_quality, train_quality
from decklens.llm.repeated_lines import remove_repeated_lines
from decklens.llm.repeated_passages import remove_repeated_passages

SOURCE_WEIGHTS = (5, 2, 1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a fifth of the documents out of training to measure accuracy."""
    docs = repartition_if_needed(read_corpus_table(spark, data_dir)).withColumn(
        "held_out", in_fold(5, 0)
    )
    prototypes = fit_prototypes(docs.where("NOT held_out"))
    return identify_language(docs, prototypes).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), "kept")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a Katz backoff model, fitted with a seventh of the corpus held out."""
    docs = repartition_if_needed(read_corpus_table(spark, data_dir))
    held_out = in_fold(7, 2)
    model = fit_katz(docs.where(~held_out))
    train_tokens = F.lit(model.summary.tokens).cast("bigint").alias("train_tokens")
    scores = score_documents(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and highest coverage of any item."""
    flagged = flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", "coverage", F.to_json("leaks").alias("leaks")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, with a SHA-256 digest of the remaining bytes."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, data_dir))
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return deduplicated.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.aggregate(
            span_lengths, F.lit(0).cast("bigint"), lambda total, length: total + length
        ).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding a quarter of the labels out of training."""
    docs = repartition_if_needed(read_corpus_table(spark, data_dir))
    held_out = in_fold(4, 2)
    model = train_quality(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen runs of lines removed."""
    deduplicated = remove_repeated_lines(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        "longest_repeat",
        "text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a data mix the same size as the corpus."""
    docs = read_corpus_table(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
