"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998), using only Spark SQL.

A source's target may require, say, 1.3 copies of each document. Rounding each independently would add sampling
error to the total. Instead, pairs of documents randomly transfer their fractional mass (in words), preserving both
expected values, until one has an integer number of copies. The other is paired with the next document. Each small
group's remainder is merged in a tree aggregation, so a source ends up less than one document away from its target.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.llm.documents import document_key, select_one_row_per_key
from decklens.llm.tokens import word_count
from decklens.operators.joins import Lookup
from decklens.operators.ordering import add_running_totals
from decklens.operators.scratch import (
    Store,
    checkpoint,
    scratch_table,
    temporary_tables,
)

FAN_IN = 64


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return `source, weight`, cycling through `pattern` over the sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    numbered = add_running_totals(sources, ["unnamed", "source"], number=F.lit(1))
    weights = F.array(*[F.lit(float(weight)) for weight in pattern])
    return numbered.select(
        "source", weights[(F.col("number") - 1) % len(pattern)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan for every row: `doc_id, size, source_size, target, taken, copies, source`.

    Sizes are word counts. A budget of `share` times the total word count is allocated according to the
    `source, weight` rows in `weights`. Each target is capped at `max_copies` times its source's size, and the excess
    is redistributed by weight to the other sources, up to their own caps. Null is treated as a separate source.
    Sources without a positive weight get no copies, nor do texts that are null or have no words.

    Copies are split evenly among duplicate rows. Null ids pass through, other columns are ignored, and empty input
    returns no rows. The result is deterministic for the same rows and `seed`.
    """
    plan = _plan_copies(docs, weights, share, max_copies, seed)
    rows = plan.withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
    rows = rows.withColumn("copies", F.expr("(copies + row) DIV rows"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return rows.select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "pool.source",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply `plan_mix`, returning one row per copy with all columns. Adds or replaces a 1-based `copy` column."""
    plan = _plan_copies(docs, weights, share, max_copies, seed).where("copies > 0")
    copy_counts = plan.select(F.struct("doc", "pool"), F.col("copies").alias("copy"))
    sampled_docs = select_one_row_per_key(
        docs, F.struct(document_key(), _source_join_key()), copy_counts
    )
    return sampled_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copy")))


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").alias("source")).alias("pool")


def _plan_copies(
    docs: DataFrame, weights: DataFrame, share: float, max_copies: int, seed: int
) -> DataFrame:
    """Compute `copies` for each sampling `unit`: a document within one source, including its duplicate `rows`."""
    with temporary_tables(docs.sparkSession) as store:
        doc_sizes = docs.select(
            document_key(), _source_join_key(), word_count().alias("size")
        )
        units = doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("rows"))
        units = store(units.withColumn("unit", F.monotonically_increasing_id()))
        targets = Lookup(
            _allocate_source_targets(units, weights, share, max_copies), "pool"
        )
        sampling_rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0)
        expected_copies = targets.join(units).withColumn(
            "expected", F.col("rows") * sampling_rate
        )
        max_leaves = targets.frame.agg(F.max("leaves")).first()[0] or 1
        rounded = expected_copies.join(
            _sample_extra_copies(expected_copies, max_leaves, seed, store),
            "unit",
            "left",
        )
        return scratch_table(
            rounded.withColumn(
                "copies", F.floor("expected") + F.coalesce("extra", F.lit(0))
            )
        )


def _allocate_source_targets(
    units: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: all sources get the same words per unit of weight, up to their capacity.

    Sources saturate in order of capacity per weight. Assuming that only the sources before a given one are saturated
    yields a lower bound on the water level. One of these bounds is exact, so the true level is their maximum.
    """
    sources = units.groupBy("pool").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.ceil(F.count("*") / FAN_IN).alias("leaves"),
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )
    sources = checkpoint(
        sources.join(source_weights, "pool", "left").withColumn(
            "room", F.col("source_size") * max_copies
        )
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    words_per_weight = 0.0
    if total_weight:
        weighted = sources.dropna(subset="weight").withColumn(
            "brim", F.col("room") / F.col("weight")
        )
        running_totals = add_running_totals(
            weighted, ["brim", "pool"], rooms=F.col("room"), weights=F.col("weight")
        )
        remaining_words = share * total_words - (F.col("rooms") - F.col("room"))
        remaining_weight = F.greatest(
            total_weight - (F.col("weights") - F.col("weight")), "weight"
        )
        words_per_weight = running_totals.agg(
            F.max(remaining_words / remaining_weight)
        ).first()[0]
    target = F.least("room", words_per_weight * F.coalesce("weight", F.lit(0.0)))
    return sources.select("pool", "source_size", "leaves", target.alias("target"))


def _sample_extra_copies(
    expected_copies: DataFrame, n_leaves: int, seed: int, store: Store
) -> DataFrame:
    """Sample the units that get an `extra` copy. Each level of a source's tree has FAN_IN times fewer nodes."""
    random_key = F.xxhash64("doc", "pool", F.lit(seed))
    mass = (F.col("expected") - F.floor("expected")) * F.col("size")
    candidate = F.struct(
        random_key.alias("lot"),
        "unit",
        F.col("size").cast("double").alias("size"),
        mass.alias("mass"),
    )
    pending = expected_copies.where(mass > 0).select(
        "pool", F.pmod(random_key, "leaves").alias("node"), candidate.alias("open")
    )
    selected_by_level = []
    while n_leaves:
        grouped = pending.groupBy("pool", "node").agg(
            F.sort_array(F.collect_list("open")).alias("field")
        )
        initial_state = F.struct(
            F.col("field")[0].alias("open"),
            F.array().cast("array<bigint>").alias("winners"),
        )
        final_state = F.aggregate(
            F.slice("field", 2, F.size("field")),
            initial_state,
            partial(_pivotal_sampling_step, len(selected_by_level)),
        )
        node_results = store(
            grouped.select("pool", "node", final_state.alias("outcome"))
        )
        selected_by_level.append(node_results.select(F.explode("outcome.winners")))
        pending = node_results.select(
            "pool", F.expr(f"node DIV {FAN_IN}").alias("node"), "outcome.open"
        )
        n_leaves = -(-n_leaves // FAN_IN) if n_leaves > 1 else 0
    residual = F.col("open")
    selected_by_level.append(
        pending.where(
            _draw_uniform(residual, len(selected_by_level)) * residual["size"]
            < residual["mass"]
        ).select("open.unit")
    )
    return (
        reduce(DataFrame.union, selected_by_level)
        .toDF("unit")
        .withColumn("extra", F.lit(1))
    )


def _pivotal_sampling_step(height: int, state: Column, challenger: Column) -> Column:
    """Transfer mass between two units until the receiver rounds up or the donor rounds down.

    The undecided unit is carried forward in the `open` field.
    """
    current = state["open"]
    total_mass = current["mass"] + challenger["mass"]

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        residual = donor.withField("mass", total_mass - receiver["size"]).alias("open")
        receiver_selected = F.struct(
            residual,
            F.array_append(state["winners"], receiver["unit"]).alias("winners"),
        )
        donor_rejected = F.struct(
            receiver.withField("mass", total_mass).alias("open"),
            state["winners"].alias("winners"),
        )
        return F.when(total_mass >= receiver["size"], receiver_selected).otherwise(
            donor_rejected
        )

    gain = F.least(current["size"], total_mass) - current["mass"]
    loss = F.least(challenger["size"], total_mass) - challenger["mass"]
    current_receives = _draw_uniform(challenger, height) * (gain + loss) < loss
    return F.when(current_receives, transfer_mass(current, challenger)).otherwise(
        transfer_mass(challenger, current)
    )


def _draw_uniform(candidate: Column, height: int) -> Column:
    """Return a uniform value in [0, 1) that is deterministic for a given document, seed and tree level."""
    return (
        F.shiftrightunsigned(F.xxhash64(candidate["lot"], F.lit(height)), 11) / 2.0**53
    )
