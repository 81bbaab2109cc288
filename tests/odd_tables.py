"""Small synthetic input tables in which nearly every row is an edge case."""

import json
from math import nan

from tests.rows import (
    food,
    make_ledger_row,
    make_response_row,
    result,
    make_revision_row,
    video,
)

RAW_VIDEOS = [
    # Exact duplicates, synonyms, whitespace padding, and ids that differ only in case.
    *[video("a", " Carb,CARBS,,bar , energy bar,rice", title="  Protein bar & rice ")]
    * 3,
    video(
        "A",
        "gels,gel,rice,protein",
        channel=" trail notes ",
        description="The price of eggs",
    ),
    video("a_1", "rice,protein,fat,tuna", channel="TRAIL NOTES", year=1999, url="u"),
    # Reloads that add a food, null out the channel, backdate the video, or change nothing.
    video("grows", "egg", "2023-05-01", "2023-05-02"),
    video(
        "grows", "egg,milk", "2023-05-01", "2025-05-02", "New Name", title="Retitled"
    ),
    video("withdrawn", "pasta,rice", "2024-03-01", "2024-03-02"),
    video("withdrawn", "pasta", "2024-03-01", "2025-03-02", None),
    video("moved", "coffee", "2024-12-31 23:59:59.999999", "2024-12-31", "New Name"),
    video("moved", "coffee,kale", "2019-12-31", "2025-01-01", "Third Name"),
    video("same", "rice,protein", "2022-02-07 20:00", "2022-02-20 23:59:59"),
    video("same", "rice,protein", "2022-02-07 08:00", "2026-02-21"),
    video("revived", "tofu", "2021-01-04", "2021-01-18", None),
    video("revived", "tofu", "2021-01-04", "2025-06-01", "Late Channel"),
    # Null and blank values.
    video("no-title", title=None, description="Sweet potato fries"),
    video("no-date", published=None, channel="Undated"),
    video("no-foods", None, title="Coffee, carbs"),
    video("blank", "", title="", channel="  ", description="oatmeal"),
    video("blank-channel", "rice,protein", channel=""),
    video("nothing", "rice", "2019-06-01", channel=None),
    # Calendar and quarter boundaries, and timestamps in DST gaps and overlaps.
    video("first-day", "banana", "2020-01-01", "2019-12-30"),
    video("quarter-start", "banana", "2025-04-01", "2025-04-02"),
    video("quarter-end", "banana", "2025-07-01", "2025-07-02"),
    video("day-28", "banana", "2025-04-28", "2025-04-29"),
    video("day-29", "banana", "2025-04-29", "2025-04-30"),
    video("skipped-hour", "fruit", "2025-03-09 02:30", "2025-11-02 01:30"),
    video("newest", "bannana,riice,crepe,x", "2026-11-01 01:30", "2027-01-02 02:00"),
    # Whitespace other than ASCII space, accents, non-Latin scripts and non-BMP characters.
    video(
        "tabs", "rice\t, rice,CRÊPE", channel="Trail Notes\t", title="\tPB&J, b.c.a.a.!"
    ),
    video(
        "wide",
        "🍌,ｚ,𝐳,🍌s",
        channel="Бег 🏃",
        title="𝐀rice 🍌 2gel",
        description="éegg 😀milk😀",
    ),
    video(
        "nested",
        "energy  gel,loop a,into loop,spag",
        title="Energy",
        description="gel\nenergy  gel",
    ),
]

SEARCH_RESPONSES = [
    *[
        make_response_row(
            1,
            [result("new", "Price of carbs"), result("shoes", "Shoes"), result("new")],
        )
    ]
    * 2,
    make_response_row(
        0,
        [result("new", "Edited: banana", "2026-11-04T00:00:00Z")],
        "2026-11-06",
        "other",
    ),
    make_response_row(
        2,
        [
            result(
                "long",
                "🍌" * 501,
                description="x" * 5000 + " egg",
                channelTitle="é" * 201,
            )
        ],
    ),
    make_response_row(
        3, list(map(result, ["a", "in-ledger", "newest", "NEW"])), phrase="other"
    ),
    make_response_row(
        4,
        [
            result(
                "at-mark", published="2026-11-01T01:30:00.999+09:00", description=None
            ),
            result("too-old", published="2026-11-01T01:29:59Z"),
            result("skipped-then", published="2026-03-08T02:30:00Z"),
            result("bare-date", published="2026-11-03"),
            result("no-such-day", published="2026-11-31T10:00:00Z"),
            result("free-text", published="yesterday"),
            result("untitled", None, description="rice"),
            result(None),
            {"id": {"playlistId": "p"}},
            {},
        ],
    ),
    # A video older than one run's watermark that reappears in the next with a later timestamp.
    make_response_row(
        5, [result("returns", published="2026-11-02T00:00:00Z")], "2026-11-07"
    ),
    make_response_row(
        6, [result("returns", published="2026-11-08T00:00:00Z")], "2026-11-08"
    ),
    make_response_row(
        7, [result("between", published="2026-11-07T00:00:00Z")], "2026-11-09"
    ),
    make_response_row(
        8, [result("next-year", published="2027-01-02T00:00:00Z")], "2027-01-05"
    ),
    make_response_row(
        9, [result(f"many-{n}", "Shoes") for n in range(52)], "2026-11-06", "other"
    ),
    # Response bodies that are intentionally malformed or contain no results.
    make_response_row(10, None, "2026-11-10", "never answered"),
    make_response_row(11, ""),
    make_response_row(12, "<html>Timed out</html>"),
    make_response_row(
        13, json.dumps({"items": [result("cut"), result("short")]})[:-20]
    ),
    make_response_row(14, json.dumps({"items": [result("trailing")]}) + " junk"),
    make_response_row(15, json.dumps([{"items": [result("in-array")]}])),
    make_response_row(16, "{'items': []}"),
    make_response_row(17, '{"items": []}, {"items": []}'),
    make_response_row(24, '{"items": []}], "more": ['),
    make_response_row(18, "null"),
    make_response_row(19, "17"),
    make_response_row(20, '{"error": {"code": 403, "message": "quota"}}'),
    make_response_row(21, '{"error": null, "items": null}'),
    make_response_row(22, " {} "),
    make_response_row(
        23, json.dumps({"error": {"code": 500}, "items": [result("despite-error")]})
    ),
]

RAW_FOODS = [
    *[food(5, " RICE ", 2.7, 28.0, None, 130.0)] * 2,
    food(6, "rice", nan, -1.0, 100.0, 900.0),
    food(7, "Rice", 100.5, 0.0, 0.0, 900.5),
    food(8, "Protein Bar", 30.0, 38.0, nan, nan),
    food(9, "tuna", 25.0, 0.0, 1.0, 200.0),
    food(10, "banana", calories=0.0),
    food(11, "bandana", calories=-5.0),
    food(12, "Crêpe", None, None, None, None),
    food(13, "🍌"),
    food(14, None),
    food(15, " "),
    food(16, ""),
]

FOOD_REVISIONS = [
    *[make_revision_row(3, 5, "2024-01-01", 3.0, 0.4)] * 2,
    make_revision_row(2, 5, "2024-01-01", 9.0),
    make_revision_row(9, 5, "2021-01-01", 3.0, name="late and older"),
    make_revision_row(4, 8, "2022-01-01", 30.0, carbs=38.0, fat=nan, calories=nan),
    make_revision_row(5, 9, "2022-01-01", None, nan, None),
    make_revision_row(6, 12, "2022-01-01", None, carbs=None, fat=None, calories=None),
    make_revision_row(7, 99, "2023-01-01", 1.0),
    make_revision_row(8, 99, "2023-02-01", 2.0),
    make_revision_row(1, 99, "2023-03-01", 1.0),
]

FOOD_TERMS = [
    ("spag", " Spaghetti"),
    ("SPAGHETTI ", "pasta"),
    ("spaghetti", "pasta"),
    ("pasta", "pasta"),
    ("gel", "hair gel"),
    ("gel", "energy gel"),
    ("energy gel", "energy gel"),
    ("energy  gel", "energy gel"),
    ("loop a", "loop b"),
    ("loop b", "loop a"),
    ("into loop", "loop a"),
    ("pb&j", "peanut butter"),
    ("b.c.a.a.", "bcaa"),
    ("🍌", "banana"),
    ("rice", "rice"),
    ("milk", "milk"),
    (" ", "blank"),
    ("egg", None),
    ("tofu", " "),
]

EDGE_CASE_TABLES = {
    "raw_videos": RAW_VIDEOS,
    "processed_videos": [
        make_ledger_row("a"),
        make_ledger_row("a", "FAILED"),
        make_ledger_row("grows"),
        make_ledger_row("in-ledger", "FAILED"),
    ],
    "search_responses": SEARCH_RESPONSES,
    "raw_foods": RAW_FOODS,
    "food_revisions": FOOD_REVISIONS,
    "food_labels": [
        (5, "whole_food"),
        (6, "whole_food"),
        (8, "sports_nutrition"),
        (777, "other"),
    ],
    "food_terms": FOOD_TERMS,
}
