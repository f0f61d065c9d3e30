"""Small test tables covering every edge case the library handles.

All rows are synthetic, including the deliberately corrupted lines, logs and JSON.
"""

import json
import math
import random
from datetime import datetime, timedelta

LARGE_USER_ID = 999_999_999_999_999_999

FRIEND_LISTS = [
    (1, [2, 3, 10]),
    (2, [1, 3, 4]),
    (3, [9, 4, 2, 1]),
    (4, [2, 3]),
    (7, []),
    (8, None),
    (9, [3, None]),
    (10, [1]),
    (11, [11, 12, 12, 13]),
    (14, [15, 15, 15, 16]),
    (14, [15, 15, 15, 16]),
    (20, [21, 22, 23]),
    (21, [22]),
    (30, [31]),
    (30, [32]),
    (-5, [-1, 0, LARGE_USER_ID]),
    (924, [1, 100]),
    (100, list(range(101, 125))),
    (9019, [101, 102, 103, 104, 105, 106]),
    (9020, [101, 102, 103, 104, 105]),
    (9021, [None]),
    *((user, [user + 1]) for user in range(200, 205)),
]


def _timestamp_at(hours: float) -> datetime:
    return datetime(2025, 3, 3) + timedelta(hours=hours)


FRIEND_LIST_UPDATES = [
    (1, 1, [4, 2, None, 2], _timestamp_at(5)),
    (1, 1, [4, 2, None, 2], _timestamp_at(5)),
    (2, 1, [9], _timestamp_at(1)),
    (3, 2, None, _timestamp_at(9)),
    (4, 2, [1], _timestamp_at(2)),
    (5, 14, None, _timestamp_at(3)),
    (6, 14, [16, 17], _timestamp_at(3)),
    (7, 50, [1, 4, 51], _timestamp_at(4)),
    (8, 30, [], _timestamp_at(4)),
    (9, 60, None, _timestamp_at(4)),
    (10, 7, None, _timestamp_at(4)),
    (11, 101, [102, 110, 101], _timestamp_at(6)),
]

ADJACENCY_LINES = list(
    enumerate(
        [
            "user\tfriends",
            "# a comment",
            None,
            "",
            " \t ",
            "1\t2, 3,,3",
            "  002 \t 1, 4,3\r",
            "\t3\t1,2,9,10\t",
            "4\t5\t6",
            "5\t\t6,7",
            "7\t",
            "8",
            "9 3,4",
            "11\t11,12",
            "20\t21,22",
            "21\t22",
            "30\t31",
            "30\t32",
            "40\t41,+42,-43,4.4,n/a,７,1234567890123456789,4 5,46\x1f",
            "-1\t2,3",
            "1234567890123456789\t1,2",
            f"{LARGE_USER_ID}\t0,9,10",
            "924\t1,100",
            *["100\t" + ",".join(map(str, [*range(101, 115), 9019]))] * 2,
        ],
        start=10,
    )
)

_PAIR_LINES = [
    *(
        "1,2\t3",
        "1,3\t0",
        "1,4\tx",
        "1,2,3\t5",
        "",
        "1,5\t2",
        None,
        " ",
        "7,7\t4",
        "1,6\t2\t",
        "1,6",
    ),
    *(
        "2,1\t1",
        "1,5\t-4",
        " 01 ,\xa09\t +2 \r",
        ",9\t1",
        "9,-1\t1",
        "3,4\t1_0",
        "3,4\t5000000000",
        "\t1,2\t9",
    ),
    *(
        "4,3\t1234567890123456789",
        "u1,2\tmany",
        "u1,2\t0",
        "1\t,8\t1",
        f"{LARGE_USER_ID},1\t2",
    ),
]
PAIR_COUNT_LINES = [
    (3 * n, f"counts_{n // 12}.txt", line) for n, line in enumerate(_PAIR_LINES)
]

_SCORED_LINES = [
    *(
        "1\t2:3,3:1,junk,4:x,:5",
        "1\t3:4, 6 : 0",
        "bad line",
        None,
        "",
        "2\t",
        "2\t2:1,2:1,9:-3,8:+2,,\r",
    ),
    *(
        "u3\t1:1",
        "3\t1:1\t",
        "3\t1:1:1,4:2",
        "555\t1:1",
        " 007\t" + ",".join(f"{n}:{n % 3}" for n in range(14)),
    ),
]
SCORED_LINES = [
    (n, f"scored_{n % 2}.txt", line) for n, line in enumerate(_SCORED_LINES)
]

REPORT_REQUESTS = [
    (n * 7 % 23, report, user)
    for n, (report, user) in enumerate(
        [
            (1, 1),
            (1, 2),
            (1, 4),
            (1, 7),
            (1, 2),
            (1, None),
            (2, 99999),
            (2, 101),
            (2, 102),
            (2, 124),
            (3, 1),
            (3, 2),
        ]
    )
]

_LINES_BY_FILE = {
    "a.txt": [
        "the cat  the",
        "The cat,\tdog",
        "",
        "a\xa0b the",
        None,
        " the\x0bend\r",
        "the cat  the",
    ],
    "A.txt": [
        'it\'s "so" it\'s"both" back\\slash \\\'',
        "caf\xe9 café CAF\xc9!",
        "\U0001f33f ｚ ﻿mark",
    ],
    "blank.txt": ["", " 　\x1c", None],
    "wide.txt": [
        " ".join(f"w{n % 13}" for n in range(40)),
        "—(the)… ... a.b​\x85x\x0cy\nz",
        "!" * 500 + "x",
    ],
}
CORPUS_LINES = [
    (n, *row)
    for n, row in enumerate(
        (name, line) for name, lines in _LINES_BY_FILE.items() for line in lines
    )
]

DOCUMENTS = [
    (1, "a b\na\n", "web"),
    (2, "a b\na\n", "web"),
    (3, "a", None),
    (4, "a\xa0c", ""),
    (5, None, "x"),
    (6, "b", "Web"),
]

_RUN_OUTPUTS = [
    (0, "x\nEXECUTION_TIME: 1.5\ndone"),
    (0, "EXECUTION_TIME: n/a\nEXECUTION_TIME: .25\nEXECUTION_TIME: 9"),
    (0, " \n EXECUTION_TIME: 2"),
    (0, "x\n EXECUTION_TIME: 2"),
    (1, "EXECUTION_TIME: 3"),
    (0, ""),
    (0, None),
    (0, " \n "),
    (None, "EXECUTION_TIME: 3"),
    (-9, "\n".join(f" line {n}\r" if n % 4 else "" for n in range(15))),
    (0, "EXECUTION_TIME:\t1.5e1 \r\nok\r\n"),
    (
        0,
        "EXECUTION_TIME: 1e999\nEXECUTION_TIME: nan\nEXECUTION_TIME: 4d\nEXECUTION_TIME: -5.",
    ),
    (0, "EXECUTION_TIME: 6EXECUTION_TIME: 7"),
    (0, "EXECUTION_TIME:EXECUTION_TIME: 7"),
    (0, "EXECUTION_TIME:\n8"),
    (
        0,
        "x\rEXECUTION_TIME: 8\nexecution_time: 8\nEXECUTION_TIME: 1,5\nEXECUTION_TIME: ８",
    ),
]
_UNIQUE_RUN_LOGS = [
    (
        n,
        n % 3,
        f"d{n % 2}",
        "legacy" if n == 4 else ("spark", "Spark", "linux")[n % 3],
        1,
        exit_code,
        output,
        _timestamp_at(n),
    )
    for n, (exit_code, output) in enumerate(_RUN_OUTPUTS)
]
RUN_LOGS = [*_UNIQUE_RUN_LOGS, _UNIQUE_RUN_LOGS[0], _UNIQUE_RUN_LOGS[9]]


def _build_run_records() -> list[tuple]:
    rng = random.Random(7)
    edge_case_durations = [None, math.nan, math.inf, 0.0, 2.0, 2.0, 90.0]
    runs = [
        (
            rng.choice([1, 1, 2, 5]),
            rng.choice(["d1", "d1", "d1", "d2", "d3", "d4", "unlisted"]),
            rng.choice(["hadoop", "spark", "spark", "linux", "Spark"]),
            rng.randint(1, 4),
            (
                rng.choice(edge_case_durations)
                if rng.random() < 0.2
                else round(rng.uniform(1, 3), 2)
            ),
            rng.choice([True, True, True, True, False, None]),
            _timestamp_at(rng.randint(0, 70)),
        )
        for _ in range(300)
    ]
    runs += [
        (9, "d1", "instant", 1, 0.0, True, _timestamp_at(1)),
        (9, "d2", "instant", 1, 0.0, True, _timestamp_at(1)),
    ]
    runs += [(9, "never", "legacy", n, 0.0, False, _timestamp_at(2)) for n in (1, 2, 3)]
    return [(run_id, *run) for run_id, run in enumerate(runs)]


RUN_RECORDS = _build_run_records()

_BASE_RUN_RECORD = {
    "dataset": "d",
    "method": "spark",
    "iteration": 1,
    "execution_time_seconds": 1.25,
    "success": True,
}
_RUN_FILE_CONTENTS = [
    *[
        json.dumps(
            [_BASE_RUN_RECORD, {**_BASE_RUN_RECORD, "execution_time_seconds": 3}],
            indent=2,
        )
    ]
    * 2,
    json.dumps(
        [
            {**_BASE_RUN_RECORD, "method": 5, "iteration": 1.0},
            {**_BASE_RUN_RECORD, "dataset": {"a": 1}, "iteration": 2**31},
        ]
    ),
    json.dumps(
        [
            {**_BASE_RUN_RECORD, "execution_time_seconds": "2", "success": "true"},
            {},
            {"Method": "x", "note": [1]},
        ]
    ),
    ' [{"method": "a", "method": "b", "success": true, "execution_time_seconds": 2e0,'
    ' "dataset": "x", "dataset": null}]\n',
    json.dumps(
        [
            {**_BASE_RUN_RECORD, "method": '\xe9"q', "success": False},
            {**_BASE_RUN_RECORD, "method": '\xe9"q', "iteration": -3},
        ]
    ),
    *(
        "[]",
        "",
        None,
        "null",
        "5",
        json.dumps(_BASE_RUN_RECORD),
        json.dumps([_BASE_RUN_RECORD])[:-9],
        json.dumps([_BASE_RUN_RECORD]) + " junk",
    ),
    *(
        json.dumps([_BASE_RUN_RECORD, item])
        for item in (None, 1, "", [_BASE_RUN_RECORD])
    ),
    *(
        "[{'method': 'x'}]",
        '[{"method": "x"}], "seal": 1',
        '[{"method": "x"}]}',
        "[{}], [{}]",
        "[{}]] [[",
    ),
]
RUN_FILES = list(enumerate(_RUN_FILE_CONTENTS))

DATASET_CATALOG = [
    ("d1", 100 * 2**20),
    ("d2", 1024 * 2**20 + 1),
    ("d3", None),
    ("d4", 100 * 2**20 - 1),
    ("unused", 5),
]

EDGE_CASE_TABLES = {
    "friend_lists": FRIEND_LISTS,
    "friend_list_updates": FRIEND_LIST_UPDATES,
    "adjacency_lines": ADJACENCY_LINES,
    "pair_count_lines": PAIR_COUNT_LINES,
    "scored_lines": SCORED_LINES,
    "report_requests": REPORT_REQUESTS,
    "corpus_lines": CORPUS_LINES,
    "documents": DOCUMENTS,
    "run_logs": RUN_LOGS,
    "run_records": RUN_RECORDS,
    "run_files": RUN_FILES,
    "dataset_catalog": DATASET_CATALOG,
}
