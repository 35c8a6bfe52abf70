"""Join utilities with size-checked broadcasts and salting for skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.operators.scratch import checkpoint, checkpoint_with_metrics

BROADCAST_BYTES = 32 * 1024 * 1024
NUM_SALT_BUCKETS = 1024
HOT_KEY_SAMPLE = 0.01
MIN_SAMPLED_ROWS = 5
HOT_KEY_ROWS = 5_000_000
MAX_HOT_KEYS = 50_000
REPEAT_FILTER_WORDS = 2**20


class Lookup:
    """A checkpointed table with one row per key, whose measured size determines the join strategy."""

    def __init__(self, df: DataFrame, *keys: str):
        row_bytes = F.octet_length(
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        )
        self.keys = list(keys)
        self.frame, metrics = checkpoint_with_metrics(
            df, rows=F.count("*"), size_bytes=F.sum(row_bytes)
        )
        self.rows: int = metrics["rows"]
        self.size_bytes: int = metrics["size_bytes"] or 0

    def hinted(self) -> DataFrame:
        """Return the table with a hint for low-skew joins: broadcast if it is small, otherwise shuffle hash."""
        return self.frame.hint(
            "broadcast" if self.size_bytes <= BROADCAST_BYTES else "shuffle_hash"
        )

    def join(self, fact_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `fact_df` (left side) to this table, using a broadcast if it is small and a salted join otherwise."""
        if self.size_bytes <= BROADCAST_BYTES:
            return fact_df.join(F.broadcast(self.frame), self.keys, how)
        return salted_join(
            fact_df, self.frame, self.keys, find_hot_keys(fact_df, self.keys), how
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys with more than 1/NUM_SALT_BUCKETS of all rows or more than HOT_KEY_ROWS rows.

    Sampling is sufficient because hot keys affect only a join's partitioning, never its result.
    Only the top MAX_HOT_KEYS are returned; adaptive query execution handles any remaining skew.
    """
    sample_df = df.select(_key_hash(keys).alias("key")).sample(HOT_KEY_SAMPLE, seed=0)
    counts_df = (
        sample_df.rollup("key")
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") >= MIN_SAMPLED_ROWS)
    )
    top_counts = dict(counts_df.orderBy(F.desc("rows"), "key").take(MAX_HOT_KEYS + 1))
    total = top_counts.pop(None, 0)
    return [
        key
        for key, rows in top_counts.items()
        if rows * NUM_SALT_BUCKETS > total or rows > HOT_KEY_ROWS * HOT_KEY_SAMPLE
    ]


def salted_join(
    fact_df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_key_hashes: list[int],
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join with hot keys salted across tasks. `other` should have few rows per key."""
    if not hot_key_hashes:
        return fact_df.join(other.hint("merge"), list(keys), how)
    num_buckets = F.when(
        _key_hash(keys).isin(hot_key_hashes), NUM_SALT_BUCKETS
    ).otherwise(1)
    salted_df = fact_df.withColumn(
        "_salt", F.pmod(F.hash(*fact_df.columns), num_buckets)
    )
    replicated_df = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a definitely unique key and possible duplicates, shuffling only key hashes.

    Duplicate hashes are broadcast as a bounded-size bitmap (a single-hash Bloom filter). False positives increase
    as it fills up, but rows with the same key always end up on the same side.
    """
    duplicate_hashes_df = (
        rows.groupBy(F.xxhash64(*keys).alias("key")).count().where(F.col("count") > 1)
    )
    return _split_by_hashes(rows, keys, duplicate_hashes_df)


def split_match_candidates(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is definitely absent from `other` and possible matches.

    Uses a bitmap filter as in `split_duplicate_candidates`. The keys must have the same types on both sides.
    """
    return _split_by_hashes(rows, keys, other.select(F.xxhash64(*keys).alias("key")))


def _split_by_hashes(
    rows: DataFrame, keys: Sequence[Column | str], hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def get_bit_position(key_hash: Column) -> tuple[Column, Column]:
        return F.pmod(F.shiftright(key_hash, 6), F.lit(REPEAT_FILTER_WORDS)), F.pmod(
            key_hash, F.lit(64)
        ).cast("int")

    positions_df = hashes_df.select(*get_bit_position(F.col("key"))).toDF(
        "_word", "bit"
    )
    bitmap_df = F.broadcast(
        checkpoint(
            positions_df.groupBy("_word").agg(
                F.expr("bit_or(shiftleft(1L, bit))").alias("_bits")
            )
        )
    )
    word_index, bit_index = get_bit_position(F.xxhash64(*keys))
    is_bit_set = (word_index == F.col("_word")) & (F.bit_get("_bits", bit_index) == 1)
    return rows.join(bitmap_df, is_bit_set, "left_anti"), rows.join(
        bitmap_df, is_bit_set, "left_semi"
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key, preferring `updates_df`. Key matching is null-safe, and each input is read once."""
    value_columns = [name for name in updates_df.columns if name not in keys]
    combined_df = target_df.select(
        *updates_df.columns, F.lit(False).alias("_new")
    ).union(updates_df.withColumn("_new", F.lit(True)))
    latest_df = combined_df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), "_new").alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*updates_df.columns)


def outer_join_counts(keys: Sequence[str], *count_dfs: DataFrame) -> DataFrame:
    """Full outer join the count DataFrames on `keys`, filling missing counts with 0."""
    return reduce(
        lambda left, right: left.join(right, list(keys), "full"), count_dfs
    ).fillna(0)


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])
