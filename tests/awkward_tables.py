"""Small synthetic versions of the app's tables, dense with edge cases that commonly break queries."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_tables

HOT_USER_ID = 7
USER_IDS = [0, -5, 2**40, 2**63 - 1, -(2**63), *range(1, 40)]

# A few dates, with gaps and an empty week. Two are daylight saving time transitions in many time zones.
DATES = [date(2022, 10, day) for day in (3, 20, 21, 22, 26, 30)]
DATES += [date(2022, 11, day) for day in range(1, 23) if day != 17]

# Times at and next to day and slot boundaries, and delays at and just past the late-arrival deadlines.
ONE_MICROSECOND = timedelta(microseconds=1)
BOUNDARY_TIMES = [
    timedelta(minutes=minutes)
    for minutes in (0, 150, 19 * 60, 19 * 60 + 15, 23 * 60 + 45)
]
TIMES = [
    *BOUNDARY_TIMES,
    ONE_MICROSECOND,
    BOUNDARY_TIMES[3] - ONE_MICROSECOND,
    timedelta(days=1) - ONE_MICROSECOND,
]
DEADLINES = [
    timedelta(minutes=20),
    timedelta(minutes=75),
    timedelta(days=1, minutes=20),
    timedelta(hours=27),
]
DELAYS = [
    *DEADLINES,
    *(deadline + ONE_MICROSECOND for deadline in DEADLINES),
    timedelta(days=-3),
    timedelta(days=6),
    timedelta(days=40),
]

# Deliberately malformed lines, along with unusual but valid ones.
EXPORT_LINES = [
    ("feed", "1\t2\tview\t2022-11-20 10:00:00\t1\t30\tiOS\t2"),
    ("feed", "1\t2\tview\t2022-11-20 10:00:00\t1\t30\tiOS\t2"),
    (
        "feed",
        '-9223372036854775808\t\\N\t\t0001-01-01 00:00:00\t-0\t0000000000000000000000030\t "iOS" \t\\N',
    ),
    ("feed", "5\t\\N\t\\N\t1582-10-10 02:30:00\t\\N\t\\N\t\\\\N\t2147483647"),
    ("message", "3\t\\N\t9999-12-31 23:59:59\t0\t20\t\t1"),
    ("message", "3\t4\t2022-03-13 02:30:00\t0\t20\tline\nbreak\t1"),
    ("message", "\\N\t4\t2022-11-20 10:00:00\t0\t20\tiOS\t1"),
    ("message", "3\t4\t\\N\t0\t20\tiOS\t1"),
    ("message", "\\N\tfour\t2022-11-20 10:00:00\t0\t20\tiOS\t1"),
    *[
        ("message", f"3\t4\t2022-11-20 10:00:00\t0\t20\tiOS\t{invalid_int}")
        for invalid_int in (
            "",
            "+1",
            " 1",
            "1\n",
            "1\r",
            "1.0",
            "1e1",
            "٣",
            "-",
            "2147483648",
        )
    ],
    *[
        ("message", f"3\t4\t{invalid_timestamp}\t0\t20\tiOS\t1")
        for invalid_timestamp in (
            "2022-02-29 10:00:00",
            "0000-01-01 00:00:00",
            "2022-11-20 24:00:00",
            "2022-11-20 10:00:60",
            "2022-11-20T10:00:00",
            "2022-11-20 10:00:00.5",
            "2022-1-2 10:00:00",
            "2022-11-20",
        )
    ],
    ("message", "9223372036854775808\t4\t2022-11-20 10:00:00\t0\t20\tiOS\t1"),
    ("message", "3\t4\t2022-11-20 10:00:00\t0\t20\tiOS\t1\t"),
    ("feed", ""),
    ("feed", None),
    ("Feed", "1\t2\tview\t2022-11-20 10:00:00\t1\t30\tiOS\t2"),
    ("", None),
]

STORED_SLICES = [
    *[(date(2022, 9, 1), "os", "iOS", 1, 2, 3, 3, 4, 4)] * 2,
    (date(2022, 9, 2), "OS", "iOS", 1, 2, 3, 3, 4, 4),
    (date(2022, 11, 17), "age", "30", 1, 2, 3, 3, 4, 4),
    (date(2022, 11, 20), "gender", "9", 1, 2, 3, 3, 4, 4),
    (date(2022, 11, 24), "os", "", 0, 0, 0, 0, 0, 0),
]

EXPERIMENTS = [
    (1, date(2022, 11, 2), date(2022, 11, 8), 1, 2, 3),
    (-2, date(2022, 11, 2), date(2022, 11, 8), 3, 0, 2**31 - 1),
    (2**40, date(1900, 1, 1), date(9999, 12, 31), 0, -1, 1),
    (4, date(2022, 11, 2), date(2022, 11, 8), 2, 2, 10),
    (5, date(2022, 11, 2), date(2022, 11, 8), 1, 2, 0),
    (6, date(2022, 11, 8), date(2022, 11, 2), 1, 2, 10),
    (7, date(2022, 11, 5), date(2022, 11, 5), 9, 1, 10),
]

ALERT_RULES = [
    (1, "feed", ["os"], 1.5, False),
    (2, "feed", ["os", "os"], 0.0, False),
    (3, "feed", ["city", "gender", "os", "source"], 1.5, True),
    (4, "message", [], -1.0, False),
    (5, "message", ["gender"], float("nan"), False),
    (6, "feed", [], float("-inf"), True),
    (7, "feed", ["os", None], 1.5, False),
    (8, "feed", ["age"], 1.5, False),
    (9, "Feed", ["os"], 1.5, False),
]

CAMPAIGNS = [
    (1, date(2022, 10, 22), 2),
    (2, date(2022, 10, 22), 0),
    (3, date(2022, 10, 21), -3),
    (4, date(2022, 11, 2), 2**31 - 1),
    (5, date(2021, 1, 1), 7),
]


def _make_random_event(rng: random.Random) -> dict:
    user_id = HOT_USER_ID if rng.random() < 1 / 3 else rng.choice(USER_IDS)
    first_date_index = user_id % 9
    event_time = datetime.combine(
        rng.choice(DATES[first_date_index:]), datetime.min.time()
    ) + rng.choice(TIMES)

    def sample_value(default, *alternatives):
        return default if rng.random() < 0.85 else rng.choice(alternatives)

    return {
        "user_id": user_id,
        "time": event_time,
        "loaded_at": event_time + sample_value(timedelta(0), *DELAYS),
        "gender": sample_value(user_id % 2, None, 0, 10),
        "age": sample_value(20 + user_id % 3 * 5, None, 0, -1),
        "os": sample_value(
            ["iOS", "Android"][user_id % 3 % 2],
            None,
            "",
            "0",
            "ios",
            "iOS ",
            "\uffff",
            "😀",
        ),
        "exp_group": sample_value(
            user_id % 5, None, user_id % 5, user_id % 4, -1 if user_id < 5 else None
        ),
        "source": sample_value(
            ["ads", "organic"][user_id % 2], None, "ads", "Ads", "other"
        ),
        "city": sample_value(
            ["Alder", "Birch", "Cedar"][user_id % 3], None, "", "é", "e\u0301", "a\tb\n"
        ),
    }


def write_edge_case_tables(folder: Path, seed: int = 0, rows: int = 2500) -> str:
    rng = random.Random(seed)
    actions = ["view"] * 9 + ["like"] * 4 + [None, "View", "like "]
    feed = [
        {
            **_make_random_event(rng),
            "action": rng.choice(actions),
            "post_id": rng.choice([None, 0, 0, 0, -1, *range(20)]),
        }
        for _ in range(rows)
    ]
    messages = [
        {
            **_make_random_event(rng),
            "receiver_id": rng.choice([None, None, 1000, *USER_IDS]),
        }
        for _ in range(rows // 4)
    ]
    return write_tables(
        folder,
        feed_actions=feed + feed[::20],
        message_actions=messages + messages[::20],
        export_lines=[
            (line_number, *line) for line_number, line in enumerate(EXPORT_LINES)
        ],
        stored_slices=STORED_SLICES,
        experiments=EXPERIMENTS,
        alert_rules=ALERT_RULES,
        campaigns=CAMPAIGNS,
    )
