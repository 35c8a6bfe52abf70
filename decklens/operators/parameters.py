"""Model parameters: a few numbers per pack or card, held in one place while the data stays distributed.

This is the only way in which aggregated rows leave the cluster for a model, and their number is checked.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from decklens.schemas import Batches

MAX_PARAMETER_ROWS = 2_000_000


def collect_parameters(aggregate: DataFrame) -> pd.DataFrame:
    """Fetch an aggregate over the catalogue. One that is too large is refused, never cut short."""
    rows = aggregate.limit(MAX_PARAMETER_ROWS + 1).toArrow()
    if len(rows) > MAX_PARAMETER_ROWS:
        raise ValueError(
            f"a model cannot hold more than {MAX_PARAMETER_ROWS:,} rows of {aggregate.columns}"
        )
    return rows.to_pandas()


def create_parameters_df(
    like: DataFrame, parameters: pd.DataFrame, schema: str
) -> DataFrame:
    """The parameters as a frame in the session of `like`, with the columns of `schema` in that order."""
    columns = StructType.fromDDL(schema)
    rows = pa.Table.from_pandas(parameters, preserve_index=False).rename_columns(
        columns.names
    )
    return like.sparkSession.createDataFrame(rows if len(rows) else [], columns)


def lookup_values(items: Column | str, values: pd.Series, default: float) -> Column:
    """Each item's value, as a list of the same length. A map literal would be searched key by key."""
    keys = pa.array(values.index, pa.string())
    numbers = np.append(values.to_numpy(float), default)

    @F.arrow_udf("array<double>")
    def look_up_values(lists: pa.Array) -> pa.Array:
        positions = pc.index_in(lists.flatten(), keys).fill_null(len(keys)).to_numpy()
        ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())
        return pa.ListArray.from_arrays(np.append(0, ends), numbers[positions])

    return look_up_values(items)


def sum_vectors(
    rows: DataFrame, size: int, contribution: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """One pass over the rows: the sum of the vectors of length `size` that their batches contribute."""

    def task_sum(batches: Batches) -> Batches:
        total = sum(map(contribution, batches), np.zeros(size))
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "value": total[total != 0]}
        )

    sums = collect_parameters(
        rows.mapInArrow(task_sum, "place bigint, value double")
        .groupBy("place")
        .sum("value")
    )
    return np.bincount(sums["place"], sums["sum(value)"], size)
