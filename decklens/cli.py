"""CLI with one subcommand per job. It only parses options and prints results; job logic lives in the library."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.analytics import cards, difficulty, estimates, hosts, packs, quality
from decklens.functions.labels import DEFAULT_NAMESPACE
from decklens.insights.rates import (
    DEFAULT_MIN_SUPPORT,
    INSIGHTS,
    KIND_ALIASES,
    run_insight,
)
from decklens.insights.reports import ReportInputs, ReportOptions
from decklens.logs.cleaning import audit_lines
from decklens.logs.drift import schema_drift
from decklens.logs.ledger import classify_files
from decklens.models import card_effects, choices, decks, players, skill
from decklens.operators.joins import Lookup
from decklens.plans.clean import CleanedLogs, clean_changed_files
from decklens.plans.compact import TARGET_FILE_BYTES, compact_months
from decklens.plans.curate import (
    write_latest_records,
    write_validated_records,
    export_parquet_tables,
)
from decklens.plans.export import export_csv
from decklens.plans.load import bootstrap_warehouse, load_logs
from decklens.plans.monthly import HOST_SKETCHES, refresh_host_sketches, refresh_totals
from decklens.plans.nightly import run_nightly
from decklens.plans.propose import propose_pack_cards
from decklens.plans.publish import (
    ReportFolder,
    format_preview,
    publish_reports,
    publish_summary,
)
from decklens.plans.reconcile import reconcile_with_logs
from decklens.session import build_session
from decklens.sources.files import Folder
from decklens.sources.landing import read_table, stream_table
from decklens.sources.logs import LogFolder
from decklens.sources.mappings import (
    build_card_catalogue,
    read_landed_catalogue,
    read_mapping_files,
)
from decklens.sources.table_folder import TableFolder
from decklens.streaming import alerts, ingest, live_rates, sessions
from decklens.warehouse.store import StoredTables, Warehouse
from decklens.warehouse.tables import ParquetTables, RunTables, normalise_runs

RUN_ANALYSES = (
    quality.duplicate_bias,
    quality.late_arrivals,
    difficulty.win_rate_cube,
    difficulty.floor_survival,
    difficulty.deadliest_enemies,
    packs.monthly_pack_trend,
    packs.version_balance_shift,
    packs.pack_level_adjusted,
    packs.host_weighted_pack_win,
    packs.pack_pair_synergy,
    packs.pack_head_to_head,
    packs.pack_drafted_vs_dealt,
    cards.card_copy_curve,
    cards.card_deck_win_rate,
    cards.card_pair_synergy,
    cards.card_pick_impact,
    cards.card_pick_by_stage,
    cards.card_upgrade_effect,
    hosts.host_win_streaks,
    hosts.host_retention,
    hosts.level_progression,
    hosts.hat_popularity,
    hosts.linked_hosts,
    estimates.run_quantiles,
    estimates.frequent_loadouts,
    estimates.pack_win_bootstrap,
    choices.pack_draft_strength,
    choices.card_preference_rank,
    choices.card_pick_prediction,
    skill.skill_adjusted_packs,
    skill.win_prediction,
    card_effects.card_win_effects,
    card_effects.card_pick_uplift,
    players.pack_recommendations,
    players.host_return_prediction,
)
CATALOGUE_ANALYSES = (
    quality.unmapped_cards,
    cards.top_cards_per_pack,
    cards.pack_rarity_rollup,
    decks.frequent_card_sets,
    decks.card_communities,
)
ANALYSES = {
    analysis.__name__: analysis for analysis in (*RUN_ANALYSES, *CATALOGUE_ANALYSES)
}
TRACKERS = ("levels", "cards", "packs", "adoption", "sessions", "alerts", "unique")
KINDS = (*INSIGHTS, *KIND_ALIASES)

OPTIONS: dict[str, dict] = {
    "kind": {"choices": KINDS},
    "analysis": {
        "choices": list(ANALYSES),
        "metavar": "ANALYSIS",
        "help": ", ".join(ANALYSES),
    },
    "tracker": {"choices": TRACKERS},
    "folder": {"help": "a warehouse, report or other output folder"},
    "--logs": {"required": True, "help": "the log root, above YYYY/MM"},
    "--cleaned": {"required": True, "help": "the folder of the cleaned logs"},
    "--warehouse": {"required": True, "help": "the warehouse folder"},
    "--cutoff": {
        "type": date.fromisoformat,
        "help": "for predictions: learn before this day, predict from it on",
    },
    "--since": {"metavar": "YYYY/MM", "help": "the first month"},
    "--until": {"metavar": "YYYY/MM", "help": "the last month"},
    "--reports": {"required": True, "help": "the folder of the published reports"},
    "--landing": {
        "required": True,
        "help": "a folder of landed tables, such as run_records.parquet",
    },
    "--output": {"required": True, "help": "the folder to write to"},
    "--store": {"help": "store the result as a table in this folder"},
    "--mappings": {"help": "the folder with packCards.json and rarities.json"},
    "--kind": {
        "choices": KINDS,
        "action": "append",
        "help": "only this report; may be repeated",
    },
    "--path": {
        "action": "append",
        "help": "only this file or folder below the log root; may be repeated",
    },
    "--append": {
        "action": "store_true",
        "help": "keep a changed file's earlier runs beside the new ones",
    },
    "--min-support": {
        "type": int,
        "help": "hide thin rows (insights: 100, reports: 1)",
    },
    "--no-overall": {"action": "store_true", "help": "leave out the Overall row"},
    "--namespace": {
        "default": DEFAULT_NAMESPACE,
        "help": "the prefix of the game's own ids",
    },
    "--all-packs": {
        "action": "store_true",
        "help": "also show the packs of other namespaces",
    },
    "--marks": {
        "action": "store_true",
        "help": "for the pivot: show which levels are above or below overall",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "show what would be published and write nothing",
    },
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size of a compacted file",
    },
    "--interval": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
    "--rows": {"type": int, "default": 1000, "help": "how many rows to print"},
}
REPORT_OPTIONS = (
    "--reports",
    "--mappings",
    "--min-support",
    "--no-overall",
    "--namespace",
)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | str | None]
COMMANDS: dict[Command, tuple[str, ...]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as the subcommand of the same name. Its return value is printed."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


@command("--logs", "--cleaned")
def clean(spark, args):
    """Clean the log files that changed since the last cleaning run."""
    totals = clean_changed_files(
        LogFolder(spark, args.logs), CleanedLogs(spark, args.cleaned)
    ).totals()
    return ", ".join(
        f"{name.replace('_', ' ')}: {count}" for name, count in totals.items()
    )


@command("--logs")
def audit(spark, args):
    """Count the valid and malformed lines in each log file."""
    logs = LogFolder(spark, args.logs)
    files = Lookup(logs.listing(), "file_path")
    return audit_lines(files.frame, logs.lines(files)).orderBy("file_path")


@command("--logs")
def drift(spark, args):
    """Show the JSON keys and value types of each month's logs."""
    logs = LogFolder(spark, args.logs)
    return schema_drift(logs.lines(Lookup(logs.listing(), "file_path"))).orderBy(
        "field", "year", "month"
    )


@command("--logs", "--warehouse")
def status(spark, args):
    """Show which files the next load will read or skip, and which are missing."""
    ledger = Warehouse(spark, args.warehouse).tables().ledger()
    return classify_files(LogFolder(spark, args.logs).listing(), ledger).orderBy(
        "status", "file_path"
    )


@command("--logs", "--warehouse", "--append", "--path")
def load(spark, args):
    """Load new and changed daily log files into the warehouse."""
    result = load_logs(
        LogFolder(spark, args.logs),
        Warehouse(spark, args.warehouse),
        not args.append,
        args.path,
    )
    return f"files loaded: {result.files_loaded}, files outside the layout: {result.outside_layout.count()}"


@command("--landing", "--warehouse")
def adopt(spark, args):
    """Bootstrap a warehouse from landed run records and their ingestion ledger."""
    landed_tables = [
        read_table(spark, args.landing, name)
        for name in ("run_records", "ingested_files")
    ]
    listing_files = Folder(spark, args.landing).glob("log_files.parquet")
    listing = read_table(spark, args.landing, "log_files") if listing_files else None
    if not bootstrap_warehouse(
        Warehouse(spark, args.warehouse), *landed_tables, listing
    ):
        raise ValueError(f"{args.warehouse} already holds a warehouse")


@command("--logs", "--warehouse", "--interval")
def watch(spark, args):
    """Stream daily log files into the warehouse as they arrive, loading each file once."""
    logs = LogFolder(spark, args.logs)
    warehouse = Warehouse(spark, args.warehouse)
    ingest.ingest_file_stream(logs, warehouse, args.interval).awaitTermination()


@command("--warehouse", "--target-bytes")
def compact(spark, args):
    """Merge small files and split oversized ones."""
    rewritten = compact_months(Warehouse(spark, args.warehouse), args.target_bytes)
    return f"partitions rewritten: {sum(map(len, rewritten.values()))}"


@command("--warehouse", "--output")
def copy(spark, args):
    """Export the current tables to a new directory as plain Parquet for external readers."""
    export_parquet_tables(_open_stored_tables(spark, args), args.output)


@command("--logs", "--warehouse", "--output")
def reconcile(spark, args):
    """Reconcile stored runs with the logs by content, write the differences, and show the affected files."""
    folders = (
        LogFolder(spark, args.logs),
        Warehouse(spark, args.warehouse),
        TableFolder(spark, args.output),
    )
    return (
        reconcile_with_logs(*folders)
        .where("missing_runs + surplus_runs > 0")
        .orderBy("status", "file_path")
    )


@command("--warehouse", "--mappings", "--output")
def propose(spark, args):
    """Write a pack mapping file with inferred packs for unmapped cards, and show missing or conflicting mappings."""
    findings = propose_pack_cards(
        _read_normalised_runs(spark, args),
        _load_mapping_files(spark, args),
        args.output,
    )
    return findings.where("status IN ('missing', 'differs')").orderBy("status", "card")


@command("--warehouse")
def totals(spark, args):
    """Refresh the monthly card pick totals."""
    return f"months recounted: {len(refresh_totals(Warehouse(spark, args.warehouse)))}"


@command("kind", "--warehouse", "--min-support")
def insight(spark, args):
    """Show one insight."""
    min_support = DEFAULT_MIN_SUPPORT if args.min_support is None else args.min_support
    return run_insight(args.kind, _open_report_tables(spark, args), min_support)


@command("--warehouse", *REPORT_OPTIONS, "--kind", "--dry-run")
def publish(spark, args):
    """Publish all or selected reports, replacing their previous versions."""
    catalogue = _load_catalogue(spark, args) if args.mappings else None
    inputs = ReportInputs(
        _open_report_tables(spark, args), catalogue, _build_report_options(args)
    )
    if args.dry_run:
        return format_preview(inputs, args.kind)
    publish_reports(inputs, ReportFolder(spark, args.reports), args.kind)
    return f"published to {args.reports}"


@command("--reports", "--dry-run")
def summary(spark, args):
    """Rebuild the summary of the published reports."""
    return publish_summary(ReportFolder(spark, args.reports), dry_run=args.dry_run)


@command("kind", "--reports", "--all-packs", "--marks")
def show(spark, args):
    """Show a published report."""
    return ReportFolder(spark, args.reports).as_sheet(
        args.kind, args.all_packs, args.marks
    )


@command("--reports", "--output")
def export(spark, args):
    """Export the published reports as CSV files for spreadsheets, replacing the previous export."""
    export_csv(ReportFolder(spark, args.reports), args.output)


@command("--logs", "--cleaned", "--warehouse", *REPORT_OPTIONS)
def nightly(spark, args):
    """Clean and load the logs, then publish all reports and their summary."""
    folders = (
        CleanedLogs(spark, args.cleaned),
        Warehouse(spark, args.warehouse),
        ReportFolder(spark, args.reports),
    )
    return run_nightly(
        LogFolder(spark, args.logs),
        _load_catalogue(spark, args),
        *folders,
        _build_report_options(args),
    ).summary


@command("analysis", "--warehouse", "--mappings", "--cutoff", "--store")
def analyse(spark, args):
    """Run an analysis or fit a model on the warehouse's records."""
    analysis = ANALYSES[args.analysis]
    runs = _read_normalised_runs(spark, args)
    kwargs = (
        {"catalogue": _load_catalogue(spark, args)}
        if analysis in CATALOGUE_ANALYSES
        else {}
    )
    if args.cutoff:
        if "cutoff" not in inspect.signature(analysis).parameters:
            raise ValueError(f"{args.analysis} takes no cut-off")
        kwargs["cutoff"] = args.cutoff
    result = analysis(runs, **kwargs)
    return (
        TableFolder(spark, args.store).store(args.analysis, result)
        if args.store
        else result
    )


@command("--warehouse", "--output")
def dedup(spark, args):
    """Write a deduplicated copy of the records, keeping the latest record per run."""
    latest_records = write_latest_records(
        _open_stored_tables(spark, args).records(), TableFolder(spark, args.output)
    )
    return f"records kept: {latest_records.count()}"


@command("--warehouse", "--output")
def validate(spark, args):
    """Write valid records, quarantine invalid ones, and count the violations per rule."""
    _, quarantine = write_validated_records(
        _open_stored_tables(spark, args).records(), TableFolder(spark, args.output)
    )
    return (
        quarantine.select(F.explode("rules").alias("rule"))
        .groupBy("rule")
        .count()
        .orderBy("rule")
    )


@command("--warehouse", "--since", "--until")
def sketch(spark, args):
    """Refresh the monthly host sketches and estimate each pack's distinct hosts over a range of months."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh_host_sketches(warehouse)
    return estimates.estimate_hosts_between(
        warehouse.read(HOST_SKETCHES), args.since, args.until
    ).orderBy("pack")


@command("--warehouse", "--mappings", "--output")
def archetypes(spark, args):
    """Cluster the winning decks, and write each deck's archetype and each archetype's profile."""
    clustering = decks.deck_archetypes(
        _read_normalised_runs(spark, args), _load_catalogue(spark, args)
    )
    with TableFolder(spark, args.output).change() as transaction:
        transaction.replace("deck_archetypes", clustering.decks)
        transaction.replace("archetype_profiles", clustering.profiles)
    return clustering.profiles.select("archetype", "decks").orderBy("archetype")


@command("tracker", "--landing", "--output", "--interval")
def track(spark, args):
    """Run a streaming query that updates a table as run records arrive in a landing directory."""
    records = stream_table(spark, args.landing, "run_records")
    runs = normalise_runs(records)
    sink_options = {
        "output": TableFolder(spark, args.output),
        "interval": args.interval,
    }
    query_factories = {
        "levels": lambda: live_rates.track_level_win_rates(runs, **sink_options),
        "cards": lambda: live_rates.track_card_pick_rates(
            runs, read_landed_catalogue(spark, args.landing), **sink_options
        ),
        "packs": lambda: live_rates.track_recent_pack_wins(runs, **sink_options),
        "adoption": lambda: live_rates.track_daily_adoption(runs, **sink_options),
        "sessions": lambda: sessions.track_sessions(runs, **sink_options),
        "alerts": lambda: alerts.monitor_balance(
            runs, notify=alerts.log_alerts, **sink_options
        ),
        "unique": lambda: ingest.write_deduplicated_runs(records, **sink_options),
    }
    query_factories[args.tracker]().awaitTermination()


@command("folder")
def superseded(spark, args):
    """List directories and files that no current table references, so a retention policy can remove them."""
    folder = TableFolder(spark, args.folder)
    has_cleaned_logs = {"lines", "state"} <= folder.latest().tables.keys()
    return "\n".join(
        (CleanedLogs(spark, args.folder) if has_cleaned_logs else folder).superseded()
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected subcommand and print its result."""
    parser = argparse.ArgumentParser(
        prog="decklens", description="Jobs on the telemetry of a deck-building game."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--rows"):
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except FileNotFoundError as error:
        parser.exit(1, f"decklens: not found: {error}\n")
    except ValueError as error:
        parser.exit(1, f"decklens: {error}\n")
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result:
        print(result)


def _open_stored_tables(spark: SparkSession, args: argparse.Namespace) -> StoredTables:
    tables = Warehouse(spark, args.warehouse).tables()
    if not tables.snapshot.tables:
        raise FileNotFoundError(f"a warehouse in {args.warehouse}")
    return tables


def _open_report_tables(spark: SparkSession, args: argparse.Namespace) -> RunTables:
    return (
        ParquetTables(spark, args.warehouse)
        if "{table}" in args.warehouse
        else _open_stored_tables(spark, args)
    )


def _read_normalised_runs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return normalise_runs(_open_stored_tables(spark, args).records())


def _load_mapping_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.mappings:
        raise ValueError("this needs --mappings")
    return read_mapping_files(spark, args.mappings)


def _load_catalogue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_card_catalogue(_load_mapping_files(spark, args))


def _build_report_options(args: argparse.Namespace) -> ReportOptions:
    min_support = (
        ReportOptions.min_support if args.min_support is None else args.min_support
    )
    return ReportOptions(min_support, not args.no_overall, args.namespace)
