"""Edge-case data for the landing tables. All records and corrupted lines are synthetic."""

import json
import random

from tests.support import DAY, JULY_1, add_line_numbers

PACKS = [
    "mod:AlphaPack",
    "mod:alphapack",
    "mod:PackMulePack",
    "mod:PackHound",
    "other:GammaPack",
    "plain",
]
PACKS += ["mod:AlphaPackV2", "plain\x00too", "mod:ＡPack", "mod:\U0001f600Pack"]
CARDS = [
    "mod:Bolt",
    "mod:Bolt+1",
    "mod:Bolt+0",
    "mod:Ward+12",
    "mod:Ward",
    "X+1+2",
    "X+1",
    "X+",
    "+3",
    "SKIP+1",
]
CARDS += [
    "mod:Café",
    "mod:Cafe\u0301",
    "Basic",
    "Basic+99999999999",
    "Basic+1\n",
    "Basic+٣",
    " Basic",
    None,
]
NON_PICKS = ["SKIP", "sKiP", "Singing Bowl", "singing bowl", "SKIPS", None]
SPACING = ["", "", "", " ", "\u00a0", "\u3000 ", "\t"]
PATHS = [
    "2023/12/31",
    "2024/01/15",
    "2024/01/a b=c%d",
    "2024/02/01",
    "2024/05/09",
    "2024/07/02",
]

PACK_CARDS = """{"mod:AlphaPack": ["Basic"], "mod:BetaPack": ["mod:Bolt", "mod:Ward", null, "X+1"],
"other:GammaPack": ["mod:Caf\\u00e9", "X"], "mod:AlphaPack": ["mod:Bolt", "SKIP"], "mod:NonePack": null,
"mod:PackHound": ["X+1", "X+"], "": ["X"]}"""
RARITIES = '{"mod:Bolt": "Rare", "mod:Ward": null, "Basic": "Common", "mod:Bolt": "Common", "mod:Ghost": "Rare"}'

RAW_FIELD_NAMES = {
    "current_packs": "currentPacks",
    "picked_hat": "pickedHat",
    "enabled_expansion_packs": "enabledExpansionPacks",
    "pack_choices": "packChoices",
}
EDGE_CASE_LINES = [
    b"",
    " \u00a0\u3000\t".encode(),
    b"{}",
    b"null",
    b"42",
    b'"ping"',
    b"[{}]",
    b'{"a":1}{"a":2}',
    b'{"a":1},{"a":2}',
    b'{"a":1} x',
    b'{"a":1}]}',
    b'{"a":1,}',
    b"{'a':1}",
    b'{"a":"\t"}',
    b'{"a":1}\x00',
    b'\xef\xbb\xbf{"a":1}',
    b'{"a":+Infinity}',
    b'{"host":"bad \xff\xe2\x82 bytes","event":{"play_id":"u"}}',
    b'{"host":"\\ud83d\\ude00 \\u00e9\\/\\u001f","n":[1.50,1e3,-Infinity]}',
    b'{"time":NaN,"event":{"playtime":NaN,"floor_reached":2.5,"ascension_level":"3.5","victory":"true"}}',
    b'{"time":"17.25","event":{"playtime":4294967296,"floor_reached":"7f","victory":"unknown"}}',
    b'{"time":1e300,"event":{"victory":true,"victory":false,"master_deck":["A"],"master_deck":null}}',
    b'{"event":{"play_id":"first"},"event":{"victory":true},"event.victory":true}',
    b'{"event":5,"_seal":"x","unparsed":1}',
    b'{"event":{"master_deck":"A","packChoices":[5,{"picked":"P","not_picked":"Q"}],"card_choices":{"a":1}}}',
    b' { "event" : { "card_choices" : [ null , { "not_picked" : [ null , 7 ] } ] } } ',
]


def make_edge_case_tables(num_records=1500, seed=7):
    """Generate rows for all landing tables, skewed so one host, play ID and time each cover about a third of records."""
    rng = random.Random(seed)
    files = {
        path: [_random_line(rng) for _ in range(20)]
        for path in (*PATHS[:4], "2024/09/01", "2024/09/_x")
    }
    files["2024/09/01"] += EDGE_CASE_LINES
    files |= {
        PATHS[4]: [],
        "2024/11/empty": [],
        "2024/12/broken": [b"{"],
        "notes.txt": [b"a note"],
    }
    files |= {
        path: [_random_line(rng), b"{"]
        for path in ("2024/09/01.cleaning", "2024/09/old/01", "backup/09/01")
    }
    files |= {
        path: [_random_line(rng)]
        for path in ("2024/09/é", "2024/09/è", "2024/09/[a]*{b}?#:", "deep/" * 80 + "x")
    }
    sizes = {
        path: sum(len(line) + 1 for line in lines) for path, lines in files.items()
    }
    ingested_files = [
        (PATHS[0], sizes[PATHS[0]], 5),
        (PATHS[1], 1, 5),
        (PATHS[2], None, 5),
        (PATHS[3], sizes[PATHS[3]], 6),
    ]
    ingested_files += [(PATHS[4], 9, 5), (PATHS[5], 9, None), ("notes.txt", 1, 1)]
    cleaner_state = [
        (PATHS[0], 5_999_999_999),
        (PATHS[1], 5_999_999_998),
        (PATHS[2], None),
        ("gone", 1),
    ]
    return {
        "run_records": add_line_numbers(
            [_random_record(rng) for _ in range(num_records)]
        ),
        "log_lines": [
            {"file_path": path, "line_no": line_no, "raw_line": line}
            for path, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ],
        "log_files": [
            {
                "file_path": path,
                "size_bytes": size,
                "mtime_ns": 5_999_999_999 if size else -1,
            }
            for path, size in sizes.items()
        ],
        "ingested_files": [
            {"file_path": path, "size_bytes": size, "mtime_s": mtime}
            for path, size, mtime in ingested_files
        ],
        "cleaner_state": [
            {"file_path": path, "mtime_ns": mtime} for path, mtime in cleaner_state
        ],
        "mapping_files": [
            {"file_name": "rarities.json", "json_text": RARITIES},
            {"file_name": "packCards.json", "json_text": PACK_CARDS},
        ],
    }


def _random_record(rng):
    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_list(make_item, max_size):
        return maybe_null([make_item() for _ in range(rng.randint(0, max_size))])

    def random_choice(picked_pool, not_picked_pool):
        return maybe_null(
            {
                "picked": maybe_null(rng.choice(picked_pool)),
                "not_picked": random_list(
                    lambda: maybe_null(rng.choice(not_picked_pool)), 3
                ),
            }
        )

    def sample_skewed(hot_key, other_key):
        return maybe_null(hot_key if rng.random() < 0.35 else other_key)

    pack_entries = random_list(
        lambda: rng.choice(SPACING) + rng.choice([*PACKS, ""]) + rng.choice(SPACING), 6
    )
    event = {
        "play_id": sample_skewed("hot", rng.choice(["", *map(str, range(900))])),
        "victory": maybe_null(rng.random() < 0.6),
        "ascension_level": maybe_null(
            rng.choice([0, 1, 1, 7, 20, 20, 25, -1, rng.randint(2, 400)])
        ),
        "character_chosen": maybe_null(rng.choice(["A", "a"])),
        "current_packs": None if pack_entries is None else ",".join(pack_entries),
        "pmversion": maybe_null(
            rng.choice(
                [
                    "1.9.2",
                    "1.10.0",
                    "01.10.0",
                    "2.0.0",
                    "2.0.0\n",
                    "dev",
                    "1.2.99999999999",
                ]
            )
        ),
        "picked_hat": maybe_null(rng.choice(["mod:Cap", "mod:Crown"])),
        "enabled_expansion_packs": maybe_null(rng.random() < 0.3),
        "playtime": maybe_null(rng.choice([-5, 0, 900, 2**31 - 1])),
        "floor_reached": maybe_null(rng.randint(-1, 9)),
        "killed_by": rng.choice(
            [None, None, "Ogre", "ogre", "Imp", "Rat", "Bat", "Eel", ""]
        ),
        "pack_choices": random_list(
            lambda: random_choice([*PACKS, " plain"], [*PACKS, "mod:NeverPack"]), 3
        ),
        "card_choices": random_list(
            lambda: random_choice(CARDS + NON_PICKS, [*CARDS, "SKIP"]), 15
        ),
        "master_deck": random_list(lambda: rng.choice(CARDS), 9),
    }
    epoch_time = sample_skewed(
        JULY_1 - DAY,
        rng.choice([0.0, -0.5, *[JULY_1 + rng.randint(-3000, 700) * 3600.125] * 30]),
    )
    host = sample_skewed("relay", rng.choice(["", "H1", *[f"h{n}" for n in range(60)]]))
    return {
        "file_path": rng.choice(PATHS),
        "epoch_time": epoch_time,
        "host": host,
        "event": maybe_null(event),
    }


def _random_line(rng):
    record = _random_record(rng)
    event = record["event"] and {
        RAW_FIELD_NAMES.get(name, name): value
        for name, value in record["event"].items()
    }
    payload = {"time": record["epoch_time"], "host": record["host"], "event": event}
    return json.dumps(payload, ensure_ascii=rng.random() < 0.2).encode()
