"""End-to-end CLI tests, from raw files to published reports."""

import json

import pytest

from decklens.cli import main
from decklens.sources.table_folder import TableFolder
from tests.support import make_log_line, write_log


@pytest.fixture
def decklens(spark, tmp_path, capsys):
    """Return a CLI runner that expands each `@name` argument to `--name=<tmp_path>/name`."""
    # The truncated line is synthetic.
    write_log(
        tmp_path,
        "logs/2024/01/15",
        make_log_line("a", victory=True),
        '{"cut',
        make_log_line("b"),
    )
    write_log(
        tmp_path,
        "mappings/packCards.json",
        json.dumps({"mod:AlphaPack": ["mod:Bolt"]}, indent=2),
    )
    write_log(
        tmp_path, "mappings/rarities.json", json.dumps({"mod:Bolt": "Rare"}, indent=2)
    )

    def run_command(command):
        main(
            [
                f"--{arg[1:]}={tmp_path / arg[1:]}" if arg[0] == "@" else arg
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_pipeline_runs_as_individual_commands(decklens, tmp_path):
    assert "|2024/01/15|2|1|" in decklens("audit @logs")
    assert "|event.victory|boolean|1|0.5|" in decklens("drift @logs")
    assert "keptlines:2,skippedlines:1,unchangedfiles:0" in decklens(
        "clean @logs @cleaned"
    )
    assert "|2024/01/15|new|" in decklens("status @logs @warehouse")
    assert "filesloaded:1" in decklens("load @logs @warehouse")
    assert "|mod:AlphaPack|1|2|0.5|" in decklens(
        "insight pack_win @warehouse --min-support 2"
    )
    assert "mod:AlphaPack" not in decklens("insight pack_win @warehouse")
    assert "|mod:Ward|true|true|2|0|" in decklens(
        "analyse unmapped_cards @warehouse @mappings @store"
    )

    write_log(tmp_path, "logs/2024/01/16", make_log_line("c"), make_log_line("d"))
    decklens("watch @logs @warehouse")
    assert "partitionsrewritten:6" in decklens("compact @warehouse")
    assert "monthsrecounted:1" in decklens("totals @warehouse")
    assert "/runs/batch=" in decklens(f"superseded {tmp_path}/warehouse")

    assert "Rare,Alpha,Bolt,1,4,25.00" in decklens(
        "publish @warehouse @reports @mappings --dry-run"
    )
    assert not (tmp_path / "reports").exists()
    decklens("publish @warehouse @reports --kind pack_win")
    assert "|Alpha|1|4|25.00|" in decklens("show pack_win @reports")
    assert "|PackWinRate|" in decklens("summary @reports")
    decklens("export @reports @output")
    assert {sheet.stem for sheet in tmp_path.glob("output/*.csv")} == {
        "Pack Win Rate",
        "Summary",
    }


def test_nightly_job_resumes_after_interruption_at_any_stage(
    decklens, stop_at, tmp_path
):
    nightly_command = "nightly @logs @cleaned @warehouse @reports @mappings"
    for step in ("state", "cards", "card_win", "summary"):
        stop_at(step, lambda: decklens(nightly_command))
    decklens(nightly_command)
    assert "|Rare|Alpha|Bolt|1|2|50.00|" in decklens("show card_win @reports")
    assert "|Alpha|50.00|NULL|" in decklens("show win_by_asc_and_pack @reports --marks")

    write_log(tmp_path, "logs/2024/01/15", make_log_line("a", victory=True))
    write_log(tmp_path, "logs/2024/02/01", make_log_line("c"), make_log_line("d"))
    decklens(nightly_command)
    assert "|Rare|Alpha|Bolt|1|3|33.33|" in decklens("show card_win @reports")


def test_commands_persist_derived_outputs(decklens, tmp_path):
    decklens("load @logs @warehouse")
    assert "recordskept:2" in decklens("dedup @warehouse @output")
    assert "|missing_outcome|1|" in decklens("validate @warehouse @output")
    assert "|mod:AlphaPack|2|1|" in decklens("sketch @warehouse --since 2024/01")
    assert "|2024/01/15|1|true|" in decklens(
        "analyse win_prediction @warehouse --cutoff 2024-01-01"
    )
    assert "|0|1|" in decklens("archetypes @warehouse @mappings @output")
    assert "2024/01/15" not in decklens("reconcile @logs @warehouse @output")
    decklens("copy @warehouse @output")
    decklens("propose @warehouse @mappings @output")
    assert {"runs", "packCards.json"} <= {
        path.name for path in (tmp_path / "output").iterdir()
    }


def test_adopt_imports_landing_folder(decklens, landings):
    decklens(f"adopt --landing {landings['odd']} @warehouse")
    assert "|1500|" in decklens("insight expansion_enabled @warehouse")


def test_track_aggregates_landing_folder(spark, decklens, landings, tmp_path):
    decklens(f"track levels --landing {landings['odd']} @output")
    assert (
        sum(
            row.total
            for row in TableFolder(spark, tmp_path / "output")
            .read("level_win_rates")
            .collect()
        )
        == 1500
    )


@pytest.mark.parametrize(
    "line",
    [
        "insight luck @warehouse",
        "insight pack_win @warehouse",
        "show pack_win @reports",
    ],
)
def test_user_errors_exit_with_error_message(decklens, capsys, line):
    with pytest.raises(SystemExit) as exc_info:
        decklens(line)
    assert exc_info.value.code and "decklens" in capsys.readouterr().err
