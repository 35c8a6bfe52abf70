"""Monthly summary tables in the warehouse, refreshed incrementally without rereading unchanged months."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from decklens.analytics.estimates import build_monthly_host_sketches
from decklens.functions.paths import parse_partition_columns
from decklens.insights.rates import filter_card_offers, compute_pick_rates
from decklens.schemas import MONTH_COLUMNS
from decklens.warehouse.store import StoredTables, Warehouse
from decklens.warehouse.tables import normalise_runs

CARD_TOTALS = "card_totals"
HOST_SKETCHES = "pack_host_sketches"


def refresh_totals(warehouse: Warehouse) -> list[str]:
    """Refresh the monthly pick and offer counts per card and return the recomputed months."""

    def compute_totals(snapshot: StoredTables, months: list[str]) -> DataFrame:
        offers = filter_card_offers(snapshot.table("cards", months)).dropna(
            subset="card"
        )
        return compute_pick_rates(offers, *MONTH_COLUMNS, "card").drop("pick_rate")

    return refresh_summary(warehouse, CARD_TOTALS, compute_totals)


def refresh_host_sketches(warehouse: Warehouse) -> list[str]:
    """Refresh the sketches used by `estimate_hosts_between` and return the recomputed months."""

    def build_sketches(snapshot: StoredTables, months: list[str]) -> DataFrame:
        return build_monthly_host_sketches(
            normalise_runs(snapshot.records(months))
        ).withColumns(parse_partition_columns("period"))

    return refresh_summary(warehouse, HOST_SKETCHES, build_sketches)


def refresh_summary(
    warehouse: Warehouse,
    table: str,
    summarise: Callable[[StoredTables, list[str]], DataFrame],
) -> list[str]:
    """Recompute the months that changed since the last refresh and return their partition names.

    The warehouse tracks a version per month, so the refresh is idempotent and catches up after a missed run.
    """
    with warehouse.change() as txn:
        snapshot = StoredTables(txn)
        summary_versions = txn.notes.setdefault(f"{table}_versions", {})
        stale_months = sorted(
            month
            for month, version in snapshot.month_versions().items()
            if summary_versions.get(month) != version
        )
        if stale_months or table not in txn.tables:
            summary_df = summarise(snapshot, stale_months).hint(
                "rebalance", *MONTH_COLUMNS
            )
            txn.replace_folders(
                table, txn.folders(table, stale_months), summary_df, MONTH_COLUMNS
            )
            summary_versions.update(snapshot.month_versions())
    return stale_months
