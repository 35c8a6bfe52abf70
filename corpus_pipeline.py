"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source mixing.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the
last preserve their input columns, including any extra ones. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.decontamination import decontaminate
from decklens.llm.documents import read_corpus_table, repartition_if_needed
from decklens.llm.language import filter_by_language, fit_prototypes
from decklens.llm.mixing import mix_sources, assign_cyclic_weights
from decklens.llm.near_duplicates import drop_near_duplicates
from decklens.llm.queries import SOURCE_WEIGHTS
from decklens.llm.repeated_lines import drop_repeated_lines
from decklens.operators.scratch import new_scratch_path, write_table
from decklens.session import build_session


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text matches a language in the `lang` column, even if they are unlabeled.

    Documents with null text or no letters are dropped. If no document has a language label, the result is empty.
    """
    return filter_by_language(docs, fit_prototypes(docs))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences, drop documents left empty as a result, and recompute `n_chars`."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the first document in each near-duplicate cluster. Texts with no words are singletons."""
    return drop_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain half of a `benchmark` item or eight consecutive tokens from one.

    Line deduplication can shrink an overlap below these thresholds, so remnants of an overlap found in the
    original `documents` table also count as contamination.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontaminate(docs, benchmark, originals=read_corpus_table(spark, sf_dir))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, with one row per `copy`. Null counts as its own source."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", unrepeated_lines),
    ("near_dedup", distinct_documents),
    ("decontamination", uncontaminated),
    ("source_mixing", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = repartition_if_needed(read_corpus_table(spark, sf_dir))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
