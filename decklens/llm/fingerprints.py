"""Document fingerprinting with FracMinHash sketches (Irber et al., 2022).

A sketch contains every shingle hash within a fixed fraction of the hash range. Unlike a fixed-size sketch, it samples
short and long documents at the same rate, so it can estimate containment between them, and the union of two
sketches is exactly the sketch of the union. Sketches are only comparable if built with the same parameters.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.llm.documents import document_key
from decklens.llm.tokens import Lists, batched_text_udf, shingles
from decklens.operators.scratch import scratch_table


def sketch(
    text: Column | str, fraction: float = 1 / 8, shingle_words: int = 5
) -> Column:
    """Return the full text's sorted, distinct 63-bit word shingle hashes in the lowest `fraction` of the hash range.

    ASCII case and whitespace differences are ignored. A null or empty text has an empty sketch, and a text
    with fewer than about `1 / fraction` shingles may too.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return batched_text_udf(
        partial(_compute_sketches, int(fraction * 2**63), shingle_words),
        "array<bigint>",
    )(text)


def fingerprint(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def with_fingerprints(
    docs: DataFrame, fraction: float = 1 / 8, shingle_words: int = 5
) -> DataFrame:
    """Add or replace the `sketch` and `fingerprint` columns, preserving all others.

    Both depend only on the full text, so identical texts and duplicate rows get identical values. A null or empty text
    has an empty fingerprint. Empty input produces empty output, and no shuffle is required.
    """
    sketched = docs.withColumn("sketch", sketch("text", fraction, shingle_words))
    return sketched.withColumn("fingerprint", fingerprint("sketch"))


def merge(left: Column | str, right: Column | str) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.array_sort(F.array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of `query` shingles present in `reference`. Return null if the query sketch is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity from two sketches. Identical sketches return 1, even when empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(left) + F.size(right) - intersection_size
        ),
        F.lit(1.0),
    )


def merge_corpus_sketches(sketched: DataFrame) -> DataFrame:
    """Merge all `sketch` values into a corpus sketch, stored as one row per `hash` because it grows with the corpus."""
    return sketched.select(F.explode("sketch").alias("hash")).distinct()


def estimate_corpus_containment(
    sketched: DataFrame, corpus_sketch: DataFrame
) -> DataFrame:
    """Estimate the fraction of each document's shingles present in a corpus, given its `merge_corpus_sketches` output.

    Return `doc_id, containment`. Duplicate rows collapse to one, and an empty sketch yields null.
    """
    hashes = sketched.select(document_key(), F.explode_outer("sketch").alias("hash"))
    joined = hashes.join(
        scratch_table(corpus_sketch).withColumn("found", F.lit(True)), "hash", "left"
    )
    scores = joined.groupBy("doc").agg(
        F.try_divide(F.count("found"), F.count("hash")).alias("containment")
    )
    return scores.select("doc.doc_id", "containment")


def _compute_sketches(threshold: int, shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes, offsets = shingles(texts, shingle_words)
    sketches, _ = (
        Lists(hashes >> 1, offsets).where(hashes >> 1 < np.uint64(threshold)).counted()
    )
    return sketches.to_arrow()
