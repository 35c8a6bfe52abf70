"""Helpers for document tables, and the conventions shared by all document operators.

A document table has an integer `doc_id` and a `text` column. Both are nullable, and ids need not be unique:

- A document is identified by its id and text. Rows that match on both are duplicates.
- Documents are ordered by id, nulls last, with ties broken by a hash of the text.
- Other columns pass through unchanged, regardless of name, unless an output column replaces them.
- Texts are never truncated. A task needs memory on the order of tens of times a text's size.
- Empty input produces an empty result with the usual schema.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.operators.joins import Lookup

KEY_TYPE = "struct<unnumbered: boolean, doc_id: bigint, text_hash: bigint>"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_needed(docs: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores. Use before expensive per-document processing."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def document_key() -> Column:
    """Build the composite key `doc`, which identifies a document and defines the corpus sort order."""
    doc_id = F.col("doc_id").cast("bigint")
    fields = (
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("doc")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns the document to `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(
    docs: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the named fields of a struct as columns."""
    return docs.withColumns({name: struct_col[name] for name in field_names})


def join_document_attributes(
    docs: DataFrame, attrs: DataFrame, sparse: bool = False
) -> DataFrame:
    """Left join `attrs`, which must have at most one row per `doc`. Unmatched documents get nulls.

    Set `sparse` when few documents have attributes: `attrs` is then broadcast if small, to avoid shuffling the texts.
    """
    join_key = temp_column_name()
    attrs_col = temp_column_name()
    names = [name for name in attrs.columns if name != "doc"]
    keyed, attrs = docs.withColumn(join_key, document_key()), attrs.select(
        "doc", F.struct(*names)
    ).toDF(join_key, attrs_col)
    joined = keyed.join(
        Lookup(attrs, join_key).hinted() if sparse else attrs.hint("shuffle_hash"),
        join_key,
        "left",
    )
    return with_struct_fields(joined, F.col(attrs_col), *names).drop(
        join_key, attrs_col
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti join `docs` with `exclusions`, which must have one row per `doc`. Remaining rows are unchanged."""
    join_key = temp_column_name()
    excluded_keys = Lookup(exclusions.select("doc").toDF(join_key), join_key).hinted()
    return (
        docs.withColumn(join_key, document_key())
        .join(excluded_keys, join_key, "anti")
        .drop(join_key)
    )


def select_one_row_per_key(
    docs: DataFrame, key: Column, selection: DataFrame
) -> DataFrame:
    """Deterministically keep one row per key in the first column of `selection`, and join its other columns."""
    join_key = temp_column_name()
    rank_col = temp_column_name()
    keyed = docs.withColumns(
        {join_key: key, rank_col: F.xxhash64(F.struct("*").cast("string"))}
    )
    deduped = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(join_key).orderBy(rank_col))
    ).where(F.col(rank_col) == 1)
    selection = selection.toDF(join_key, *selection.columns[1:])
    return (
        deduped.drop(rank_col, *selection.columns[1:])
        .join(selection.hint("merge"), join_key)
        .drop(join_key)
    )
