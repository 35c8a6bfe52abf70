"""Test the physical plan properties that determine query cost at scale."""

import re

import pytest

from decklens.analytics import queries as analytics
from decklens.insights import queries as insights
from decklens.logs import queries as logs
from decklens.logs.parsing import parse_records
from decklens.sources.landing import read_table
from decklens.warehouse import queries as warehouse

FIELDS_READ = {
    insights.win_rate_by_level: {"victory", "ascension_level"},
    insights.card_pick_rate: {"card_choices", "picked", "not_picked"},
    insights.card_win_rate: {"play_id", "victory", "master_deck"},
    analytics.pack_pair_synergy: {"victory", "current_packs"},
    analytics.host_retention: {"host", "epoch_time"},
}
SINGLE_SCAN_QUERIES = [
    logs.clean_audit,
    logs.log_schema_drift,
    analytics.monthly_pack_trend,
    analytics.pack_pair_synergy,
    analytics.win_rate_cube,
    analytics.level_progression,
    analytics.pack_win_bootstrap,
]
NO_SHUFFLE_QUERIES = [
    warehouse.runs_table,
    warehouse.master_deck_table,
    warehouse.packs_present_table,
    warehouse.pack_choices_table,
    warehouse.cards_table,
]


@pytest.fixture
def plan_of(spark, landings, capsys):
    def explain(query):
        query(spark, landings["sample"]).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", FIELDS_READ)
def test_scans_prune_unused_columns(plan_of, query):
    schemas = "".join(re.findall(r"ReadSchema: (.*)", plan_of(query)))
    assert set(re.findall(r"(\w+):", schemas)) - {"event"} == FIELDS_READ[query]


@pytest.mark.parametrize("query", SINGLE_SCAN_QUERIES)
def test_large_table_is_scanned_once(plan_of, query):
    assert (
        len(re.findall(r"Location: .*(?:run_records|log_lines)", plan_of(query))) == 1
    )


@pytest.mark.parametrize("query", NO_SHUFFLE_QUERIES)
def test_tables_are_built_without_shuffles_or_python_udfs(plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query))


def test_filtering_parsed_records_does_not_reparse_json(plan_of):
    plan = plan_of(
        lambda spark, folder: parse_records(
            read_table(spark, folder, "log_lines")
        ).where("event.victory")
    )
    assert (
        plan.count("from_json(StructField(pair") == plan.count("read_json_line(") == 1
    )
    assert "Exchange" not in plan


def test_changed_file_month_filter_is_pushed_down_to_log_lines_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(file_path",
        plan_of(logs.rows_of_changed_files),
    )
