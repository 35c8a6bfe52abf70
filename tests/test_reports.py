"""Test insights and reports against hand-calculated results for five runs."""

import csv
import json
from datetime import datetime

import pytest

from decklens.insights import views
from decklens.insights.rates import run_insight
from decklens.insights.reports import (
    REPORTS,
    ReportInputs,
    ReportOptions,
    win_by_level_report,
)
from decklens.plans import queries
from decklens.plans.export import export_csv, read_export
from decklens.plans.propose import propose_pack_cards
from decklens.plans.publish import (
    ReportFolder,
    format_preview,
    publish_reports,
    publish_summary,
)
from decklens.schemas import MAPPING_FILES_SCHEMA
from decklens.sources.mappings import build_card_catalogue
from decklens.warehouse.tables import DerivedTables
from tests.support import (
    list_all_files,
    assert_same_rows,
    make_catalogue_df,
    choice,
    record,
    collect_rows,
    make_runs_df,
)

ALPHA = "mod:AlphaPack"
BETA = "mod:BetaPack"
GAMMA = 'other:"G, a"Pack'
RECORDS = [
    record(
        play_id="r1",
        victory=True,
        ascension_level=20,
        enabled_expansion_packs=True,
        current_packs=f"{ALPHA}, {BETA},",
        master_deck=["mod:Bolt", "mod:Bolt+1"],
        pack_choices=[choice(ALPHA, BETA, GAMMA)],
        card_choices=[choice("mod:Bolt+1", "mod:Ward"), choice("Skip", "mod:Bolt")],
    ),
    record(
        play_id="r2",
        victory=True,
        ascension_level=20,
        current_packs=ALPHA,
        master_deck=["mod:Ward+12", "Basic", "Basic"],
        card_choices=[choice("Singing Bowl", "mod:Ward+1")],
    ),
    record(
        play_id="r3",
        ascension_level=20,
        current_packs=BETA,
        master_deck=["mod:Bolt"],
        pack_choices=[choice(BETA)],
    ),
    record(play_id="r4"),
    record(
        play_id="r5",
        victory=False,
        ascension_level=25,
        current_packs=ALPHA,
        master_deck=[],
    ),
]
EXPECTED_ROWS = {
    "win_by_asc": [(0, 0, 1, 0.0), (20, 2, 3, 2 / 3), (25, 0, 1, 0.0)],
    "median_deck_size": [(20, 2, 2)],
    "pack_pick": [(ALPHA, 1, 1, 1.0), (BETA, 1, 2, 0.5), (GAMMA, 0, 1, 0.0)],
    "pack_win": [(ALPHA, 2, 3, 2 / 3), (BETA, 1, 2, 0.5)],
    "card_pick": [("mod:Bolt", 1, 2, 0.5), ("mod:Ward", 0, 2, 0.0)],
    "card_win": [
        ("Basic", 2, 2, 1.0),
        ("mod:Ward", 1, 1, 1.0),
        ("mod:Bolt", 2, 3, 2 / 3),
    ],
    "win_by_asc_and_pack": [
        (ALPHA, 2 / 3, 1.0, *[None] * 20),
        (BETA, 0.5, 0.5, *[None] * 20),
    ],
    "expansion_enabled": [(5, 1, 0.2)],
}


@pytest.fixture
def inputs(spark):
    catalogue = make_catalogue_df(
        spark,
        {BETA: ["mod:Bolt", "mod:Ward"], ALPHA: ["mod:Bolt"]},
        {"mod:Bolt": "Common"},
    )
    tables = DerivedTables(make_runs_df(spark, RECORDS))
    return lambda **options: ReportInputs(tables, catalogue, ReportOptions(**options))


@pytest.fixture
def folder(spark, tmp_path):
    return ReportFolder(spark, tmp_path / "reports")


@pytest.mark.parametrize("kind", EXPECTED_ROWS)
def test_insights_return_expected_rows_in_order(inputs, kind):
    assert (
        collect_rows(run_insight(kind, inputs().tables, min_support=1))
        == EXPECTED_ROWS[kind]
    )


def test_min_support_is_inclusive_for_packs_and_exclusive_for_levels(inputs):
    assert [
        row[0]
        for row in collect_rows(run_insight("pack_win", inputs().tables, min_support=3))
    ] == [ALPHA]
    assert collect_rows(win_by_level_report(inputs(min_support=3))) == [
        (1, "Overall", 2, 5, "40.00")
    ]
    assert collect_rows(
        win_by_level_report(inputs(min_support=2, include_overall=False))
    ) == [(1, "20", 2, 3, "66.67")]


def test_unknown_kind_raises(inputs, folder):
    for job in (
        lambda: run_insight("luck", inputs().tables),
        lambda: publish_reports(inputs(), folder, ["luck"]),
    ):
        with pytest.raises(ValueError, match="unknown kind"):
            job()


def test_malformed_mapping_file_raises(spark):
    files = spark.createDataFrame(
        [("packCards.json", '{"A": ["a"],}'), ("rarities.json", "{}")],
        MAPPING_FILES_SCHEMA,
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        build_card_catalogue(files).collect()


def test_publish_overwrites_only_the_selected_report(inputs, folder):
    publish_reports(inputs(), folder)
    publish_reports(inputs(min_support=3, namespace="m"), folder, ["pack_win"])
    assert collect_rows(folder.report("pack_win")) == [(1, "od:Alpha", 2, 3, "66.67")]
    assert collect_rows(folder.report("card_win")) == [
        (1, "Unknown", "Beta", "Ward", 1, 1, "100.00"),
        (2, "Common", "Alpha", "Bolt", 2, 3, "66.67"),
    ]
    assert all(
        tuple(folder.as_sheet(report.kind).columns) == report.headers
        for report in REPORTS
    )


def test_publish_is_atomic_across_reports(inputs, folder, stop_at):
    publish_reports(inputs(), folder)
    cells_before = collect_rows(folder.cells())
    stop_at("card_win", lambda: publish_reports(inputs(min_support=3), folder))
    assert_same_rows(folder.cells(), cells_before)
    publish_reports(inputs(), folder)
    assert_same_rows(folder.cells(), cells_before)


def test_other_namespaces_are_filtered_from_views_but_published_and_exported(
    inputs, folder, tmp_path
):
    publish_reports(inputs(), folder, ["pack_pick", "median_deck"])
    assert [row.Pack for row in folder.as_sheet("pack_pick").collect()] == [
        "Alpha",
        "Beta",
    ]
    assert collect_rows(views.filter_own_packs(folder.report("median_deck"))) == [
        (1, 20, 2)
    ]
    export_csv(folder, tmp_path / "csv")
    assert [row[::3] for row in read_exported_csv(tmp_path, "Pack Pick Rate")] == [
        ["How often a pack is picked"],
        ["Pack", "Pick Rate"],
        ["Alpha", "100.00"],
        ["Beta", "50.00"],
        ['other:"G, a"', "0.00"],
    ]


def read_exported_csv(tmp_path, title):
    return list(csv.reader((tmp_path / f"csv/{title}.csv").read_text().splitlines()))


def test_repeated_export_overwrites_reports_and_includes_marks(
    spark, inputs, folder, tmp_path
):
    for min_support in (1, 3):
        publish_reports(
            inputs(min_support=min_support),
            folder,
            ["win_by_asc_and_pack", "median_deck"],
        )
        export_csv(folder, tmp_path / "csv")
    assert read_exported_csv(tmp_path, "Win Rate by Pack and Asc")[2:] == [
        ["Alpha", "66.67", "100.00", *["N/A"] * 20]
    ]
    assert read_exported_csv(tmp_path, "Median Deck Sizes")[1:] == [
        ["Ascension Level", "Median Deck Size"]
    ]
    marks = ["above", *[None] * 20]
    assert collect_rows(folder.as_sheet("win_by_asc_and_pack", marks=True)) == [
        ("Alpha", "66.67", *marks)
    ]
    exported_df = read_export(spark, tmp_path / "csv").select("record_no", "marks")
    assert_same_rows(
        exported_df, [(1, None), (2, None), (1, None), (2, None), (3, marks)]
    )


def test_preview_shows_row_count_and_headers_even_for_empty_report(inputs):
    assert format_preview(
        inputs(min_support=3), ["pack_win", "median_deck"]
    ).splitlines() == [
        "Pack Win Rate (1 of 1 rows)",
        "Pack, Wins, Total, Win Rate",
        "Alpha, 2, 3, 66.67",
        "",
        "Median Deck Sizes (0 of 0 rows)",
        "Ascension Level, Median Deck Size",
    ]


def test_summary_lists_published_reports(inputs, folder, tmp_path):
    assert publish_summary(folder).count() == 0
    publish_reports(inputs(min_support=3), folder, ["pack_win", "median_deck"])
    files_before = list_all_files(tmp_path)
    updated_at = datetime(2024, 3, 4, 5, 6)
    dry_run_rows = collect_rows(publish_summary(folder, updated_at, dry_run=True))
    assert list_all_files(tmp_path) == files_before
    assert_same_rows(publish_summary(folder, updated_at), dry_run_rows)
    assert (
        "Pack Win Rate",
        "Win rate for each pack",
        1,
        "2024/03/04 05:06",
    ) in dry_run_rows
    assert sorted(row[2] for row in dry_run_rows) == [0, 1]


def test_exported_marks_match_exported_percentages(spark, data_dir):
    records = queries.export_reports(spark, data_dir).collect()
    for report in REPORTS:
        description, headers, *rows = sorted(
            row for row in records if row.title == report.title
        )
        assert (description.cells, tuple(headers.cells)) == (
            [report.description],
            report.headers,
        )
        for row in rows:
            assert len(row.cells) == len(report.headers)
            if report.kind == "pack_win":
                assert int(row.cells[2]) >= 200
            if report.kind == "win_by_asc_and_pack":
                overall, *level_rates = (
                    float(cell.replace("N/A", "nan")) for cell in row.cells[1:]
                )
                assert row.marks == [
                    "above" if r > overall else "below" if r < overall else None
                    for r in level_rates
                ]


def test_proposed_pack_file_adds_only_unmapped_cards(spark, tmp_path):
    mapping = {ALPHA: ["Misplaced"], "": ["Homeless"]}
    files = spark.createDataFrame(
        [("packCards.json", json.dumps(mapping)), ("rarities.json", "{}")],
        MAPPING_FILES_SCHEMA,
    )
    records = [
        record(
            current_packs=BETA, card_choices=[choice("New", "Misplaced", "Homeless")]
        )
    ] * 20
    propose_pack_cards(make_runs_df(spark, [*records, *RECORDS]), files, tmp_path)
    assert json.loads((tmp_path / "packCards.json").read_text()) == mapping | {
        BETA: ["Homeless", "New"]
    }


def test_summary_counts_published_rows(spark, data_dir):
    row_counts = dict(
        collect_rows(
            queries.publish_all_reports(spark, data_dir).groupBy("title").count()
        )
    )
    expected = [
        (report.title, report.description, row_counts.get(report.title, 0))
        for report in REPORTS
    ]
    assert_same_rows(
        queries.report_summary(spark, data_dir).drop("last_updated"), expected
    )
