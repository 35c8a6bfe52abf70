"""Pure-Python, line-by-line reference implementation of the log jobs."""

import json
import math
import re
import unicodedata
from collections import Counter
from datetime import datetime, timedelta

from tests.support import read_landing

BLANK, BROKEN = object(), object()
SPACES = "".join(
    chr(code_point)
    for code_point in range(0x3001)
    if unicodedata.category(chr(code_point)) == "Zs"
)


def parse_raw_line(raw_line):
    text = raw_line.decode("utf-8", "replace")
    try:
        return json.loads(text)
    except ValueError:
        return BLANK if re.fullmatch(r"\s*", text) else BROKEN


def is_day_file(path):
    return bool(re.fullmatch(r"[0-9]{4}/[0-9]{2}/[^/]+", path)) and not path.endswith(
        ".cleaning"
    )


def month_of(path):
    return int(path[:4]), int(path[5:7])


def split_pack_list(pack_list):
    return [
        entry.strip(SPACES)
        for entry in (pack_list or "").split(",")
        if entry.strip(SPACES)
    ]


def card_of(text):
    return None if text is None else re.sub(r"\+[0-9]+\Z", "", str(text))


def is_real_pick(text):
    return text is not None and text.upper() != "SKIP" and text != "Singing Bowl"


def as_dict(value):
    return value if isinstance(value, dict) else {}


def as_list(value):
    return value if isinstance(value, list) else []


def as_number(value):
    try:
        return float(value) if math.isfinite(float(value)) else None
    except (TypeError, ValueError):
        return None


def as_integer(value):
    rounded = round(as_number(value) or 0)
    return rounded if -(2**31) <= rounded < 2**31 else 0


class RawRun:
    """A run parsed from one JSON object in a daily log file."""

    def __init__(self, path, line_no, sent):
        self.path = path
        self.line_no = line_no
        self.sent = sent
        self.month = month_of(path)
        self.event = as_dict(sent.get("event"))
        self.won = self.event.get("victory") in (True, "true")
        self.deck = as_list(self.event.get("master_deck"))
        self.drafts = [
            as_dict(draft) for draft in as_list(self.event.get("packChoices"))
        ]
        self.rewards = [
            as_dict(reward) for reward in as_list(self.event.get("card_choices"))
        ]

    def offers(self):
        picks = [
            (card_of(reward["picked"]), True)
            for reward in self.rewards
            if is_real_pick(reward.get("picked"))
        ]
        return picks + [
            (card_of(text), False)
            for reward in self.rewards
            for text in as_list(reward.get("not_picked"))
        ]

    def table_rows(self):
        return {
            "runs": 1,
            "master_deck": len(self.deck),
            "packs_present": len(split_pack_list(self.event.get("currentPacks"))),
            "pack_choices": sum(
                1 + len(as_list(draft.get("not_picked"))) for draft in self.drafts
            ),
            "cards": len(self.deck) + len(self.offers()),
        }

    def flat(self):
        get_field = self.event.get
        epoch_time = as_number(self.sent.get("time"))
        return (
            *(self.path, self.line_no, get_field("play_id")),
            (
                None
                if epoch_time is None or abs(epoch_time) > 1e12
                else datetime(1970, 1, 1) + timedelta(seconds=epoch_time)
            ),
            *(
                *self.month,
                self.sent.get("host"),
                self.won,
                as_integer(get_field("ascension_level")),
            ),
            *map(
                get_field,
                ("character_chosen", "currentPacks", "pmversion", "pickedHat"),
            ),
            get_field("enabledExpansionPacks") in (True, "true"),
            *(
                as_integer(get_field("playtime")),
                as_integer(get_field("floor_reached")),
                get_field("killed_by"),
            ),
            *map(len, (self.deck, self.drafts, self.rewards)),
        )


class ReferenceLogs:
    """Parsed log tables from a landing directory, used to compute expected results."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        log_files = read_landing(data_dir, "log_files")
        self.files = {
            row["file_path"]: row
            for row in log_files
            if not row["file_path"].endswith(".cleaning")
        }
        lines = [
            row
            for row in read_landing(data_dir, "log_lines")
            if row["file_path"] in self.files
        ]
        parsed_lines = {
            (row["file_path"], row["line_no"]): parse_raw_line(row["raw_line"])
            for row in lines
        }
        self.kept = [
            (*key, parsed_lines[key])
            for key in sorted(parsed_lines)
            if parsed_lines[key] not in (BLANK, BROKEN)
        ]
        self.kept_counts = Counter(path for path, _, _ in self.kept)
        self.skipped_counts = Counter(
            path for (path, _), value in parsed_lines.items() if value is BROKEN
        )
        self.runs = [
            RawRun(*line)
            for line in self.kept
            if is_day_file(line[0]) and isinstance(line[2], dict)
        ]

    def due(self):
        ingested_files = {
            tuple(row.values()) for row in read_landing(self.data_dir, "ingested_files")
        }
        current_files = {
            (path, row["size_bytes"], row["mtime_ns"] // 10**9)
            for path, row in self.files.items()
        }
        return {
            path for path, _, _ in current_files - ingested_files if is_day_file(path)
        }

    def history(self):
        raw_field_names = {
            "current_packs": "currentPacks",
            "pack_choices": "packChoices",
        }
        runs = []
        for row in read_landing(self.data_dir, "run_records"):
            event = {
                raw_field_names.get(key, key): value
                for key, value in as_dict(row["event"]).items()
            }
            runs.append(
                RawRun(row["file_path"], row["line_no"], row | {"event": event})
            )
        return runs

    def after_replacing(self):
        pending_paths = self.due()
        return [run for run in self.history() if run.path not in pending_paths] + [
            run for run in self.runs if run.path in pending_paths
        ]
