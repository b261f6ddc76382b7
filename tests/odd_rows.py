"""Edge-case rows appended to the shared test tables. All data, including the malformed text, is synthetic."""

import json
import math
from datetime import datetime, timedelta

from tallynet.plans.inputs import HOLDOUT_PERIOD, NEW_SEASON, PLAYERS, TRAINING_PERIOD

NOON = datetime(2023, 1, 20, 12)
DEFAULT_FEATURES = [0, 1, 0, 2, 1, 3, 0, 2]
LARGEST, SMALLEST = 2**31 - 1, -(2**31)


def search(
    obs_id,
    features=DEFAULT_FEATURES,
    target=0,
    dt=TRAINING_PERIOD,
    dest="velmarra",
    delay=timedelta(0),
    **overrides,
):
    row = {
        "obs_id": obs_id,
        "dt": dt,
        "dest": dest,
        "hotel_id": -1,
        "event_time": NOON,
        "loaded_at": NOON + delay,
    }
    return row | {"features": features, "target": target} | overrides


def make_click(click_id, revision=1, **overrides):
    row = {
        "click_id": click_id,
        "revision": revision,
        "partner": "odd",
        "hotel_id": -1,
        "origin_code": "",
    }
    dates = {
        "clickdate": 20230120,
        "checkin": "20230121",
        "checkout": "20230123",
        "received_at": NOON,
    }
    return row | dates | {"outcome": 1} | overrides


def make_player(row_id, value="1", **overrides):
    return {
        "row_id": row_id,
        "season": "2015-16",
        **dict.fromkeys(PLAYERS.variables, value),
        "mins": "100",
    } | overrides


def make_node(model_id, node_idx, parents=(), scores=None, name="x", cardinality=2):
    scores = [6.0] * len(parents) if scores is None else scores
    row = {
        "model_id": model_id,
        "node_idx": node_idx,
        "cardinality": cardinality,
        "node_name": name,
    }
    return row | {"parents": list(parents), "scores": list(scores)}


def make_model_line(node_idx, parents=(), **overrides):
    return json.dumps(
        {
            "_1": node_idx,
            "_2": 2,
            "_3": "x",
            "_4": list(parents),
            "_5": [6] * len(parents),
        }
        | overrides
    )


_OBSERVATIONS = [
    *[search(-1, target=1)] * 2000,
    search(-2, [0, 1, 0, 2, 1, LARGEST, 0, 2], target=-3),
    search(-3, [0, 1, 0, 2, 1, SMALLEST, 0, 2], dt=HOLDOUT_PERIOD),
    search(-4, dest="Velmarra"),
    search(-5, dest="007"),
    search(-6, dest="a/b=c%d [é]*", dt="20230402-20230408"),
    search(-7, dt="20240229-20240229", event_time=datetime(2024, 2, 29, 23, 59, 59)),
    search(-8, dt="20250101-20250101", target=None),
    search(-9, [None] * 8, target=None),
    search(-10, [None, 77, 0, 2, 1, 3, 0, 2]),
    search(-11, [0, 1, 0, 2, 1, 3, 0, 99], target=None),
    search(-12, delay=timedelta(hours=1), dt=HOLDOUT_PERIOD),
    search(-13, delay=timedelta(hours=24)),
    search(-14, delay=timedelta(hours=24, microseconds=1)),
    search(-15, delay=timedelta(days=-3), dt=HOLDOUT_PERIOD, hotel_id=None),
    search(-16, None, target=None, event_time=None),
    search(-17, []),
    search(-18, [*DEFAULT_FEATURES, None]),
]

_CLICKS = [
    make_click(-1, 3, hotel_id=None, received_at=datetime(2022, 1, 1)),
    make_click(-1, 2, received_at=datetime(2024, 1, 1)),
    make_click(-2, 1, hotel_id=-77, received_at=datetime(2022, 1, 1)),
    make_click(-2, 2, outcome=None, received_at=datetime(2024, 1, 1)),
    *[make_click(-3)] * 600,
    make_click(-4, checkin="2023011", checkout="20230229", outcome=-1),
    make_click(
        -5, checkin=" 20230121", checkout="20230123\n", clickdate=20230131, hotel_id=-2
    ),
    make_click(-6, 0, clickdate=20230132),
]

_WINDOWS = [
    {
        "hotel_id": -1,
        "origin_code": code,
        "clickdate": end_date,
        "window_begin": start_date,
    }
    for code in ["", " ", 'a"b,c\\', "two\nlines", "return\r", "\r\n", "#"]
    for start_date, end_date in [
        (20230120, 20230120),
        (20230121, 20230119),
        (20230101, 20230201),
        (20230121, 20230120),
    ]
] + [{}]

_CELLS = [
    ".5",
    "5.",
    "-0",
    "0",
    "1e999",
    "1e-999",
    "1d",
    "0x10",
    "٣",
    "\t1",
    "1\n",
    "1\r",
    "+",
    ".",
]
_CELLS += [" ", 'a"b', "c\\", "\N{GRINNING FACE}", "\N{REPLACEMENT CHARACTER}"]
_DATES = [
    "MARCH 4, 1990",
    "Mar 4, 1990",
    "February 29, 1900",
    "March 4, 1990\n",
    "October 10, 1582",
    "May 00, 2000",
]
_PLAYERS = [
    *(make_player(-1 - i, value) for i, value in enumerate(_CELLS)),
    *(
        make_player(-101 - i, value, season=NEW_SEASON)
        for i, value in enumerate(["1e9", "-1e9", "", None])
    ),
    *(make_player(-201 - i, birthdate=date) for i, date in enumerate(_DATES)),
    make_player(-301, mins="2147483647.9", season=None),
    make_player(-302, mins="2147483648", season=""),
    make_player(-303, mins="-0.9", remark='"\r\n,'),
    make_player(-304, mins="-2147483648.5"),
]

_NODES = [
    *(
        make_node(-1, node_idx, range(node_idx), cardinality=LARGEST)
        for node_idx in range(9)
    ),
    *(make_node(-2, node_idx, name='say "hi" \\') for node_idx in range(9)),
    make_node(-3, 2),
    make_node(-3, 5, [2], [5.125]),
    make_node(-3, 7, [2, 5], [5.135, 1234567.895]),
    make_node(-3, 70, [2, 5, 7], [5.0, -1.0, 5.0]),
    *[make_node(-4, 0)] * 200,
    *(
        make_node(-4, node_idx, [node_idx - 1], [100.0 - node_idx])
        for node_idx in range(1, 19)
    ),
    make_node(-4, 19, [0, 18], [4.5, 50.0]),
]

_RUNS = [
    {"model_id": model_id, "series_id": -1, "dt": dt, "saved_at": datetime(year, 1, 1)}
    for model_id, dt, year in [
        (-1, "b", 2020),
        (-2, "b", 2020),
        (-3, "a", 2030),
        (-99, "z", 2030),
    ]
]

_FILES = [
    [make_model_line(node_idx, [(node_idx + 1) % 21]) for node_idx in range(21)]
    + [make_model_line(21, [0])],
    [
        make_model_line(0, [1]),
        make_model_line(1, [0]),
        make_model_line(2, [1]),
        make_model_line(3, [2, 4]),
        make_model_line(4, [3, 9, 9]),
    ],
    ["", "   "],
    [
        make_model_line(0),
        make_model_line(1, [0], _3='é\n"', extra={"_1": [None]}),
        ' { "_5":[1e2],"_4":[0],"_3":"","_2":1,"_1":2 } ',
    ],
    [
        make_model_line(0) + suffix
        for suffix in (" trailing", make_model_line(0), f",{make_model_line(0)}", "]")
    ]
    + [f"[{make_model_line(0)}]", "null", "7", "\t"],
    [
        make_model_line("0"),
        make_model_line(0.5),
        make_model_line(2**31),
        make_model_line(True),
        make_model_line(0, _2=None),
        make_model_line(0, _3=5),
        make_model_line(0, _3={}),
        make_model_line(0, _3=["x"]),
    ],
    [
        make_model_line(0, ["1"]),
        make_model_line(0, [1.5]),
        make_model_line(0, [None]),
        make_model_line(0, [[1]]),
        make_model_line(0, _4=1),
        make_model_line(0, [1, "a", 2]),
    ],
    [
        make_model_line(0, [0], _5=[score])
        for score in ["6", "NaN", math.nan, math.inf, True, {}]
    ]
    + [make_model_line(0).replace('"', "'")],
    [make_model_line(1), make_model_line(1, [0]), make_model_line(-1, [1], _2=-5)],
]

_PROBABILITIES = [
    {
        "run_id": -1,
        "dt": dt,
        "dest": "all",
        "features": [noise, *DEFAULT_FEATURES[1:-1], last_feature, target],
        "probability": probability,
    }
    for dt in ["001", "1"]
    for noise, last_feature, target, probability in [
        (0, 0, 0, 1.0),
        (0, 0, 1, 1e-300),
        (1, 0, 1, 1e-300),
        (0, 1, 0, 0.0),
        (0, 1, 1, 0.0),
        (0, 2, 0, 0.0),
        (0, 3, 0, 0.0),
        (0, 3, 1, 0.5),
        (0, 4, SMALLEST, 0.1),
        (0, 4, LARGEST, 0.2),
        (0, 5, 0, math.nan),
        (0, 5, None, 0.1),
    ]
]

EDGE_CASE_ROWS = {
    "observations": _OBSERVATIONS,
    "partner_clicks": _CLICKS,
    "hotels": [
        {"hotel_id": -1, "star_rating": math.nan},
        {"hotel_id": -2, "star_rating": math.inf, "destination_code": ""},
    ],
    "click_windows": _WINDOWS,
    "player_stats": _PLAYERS,
    "model_nodes": _NODES,
    "model_runs": _RUNS,
    "model_lines": [
        {"file_id": -file_id, "line_no": line_no, "json_line": json_line}
        for file_id, lines in enumerate(_FILES, start=1)
        for line_no, json_line in enumerate(lines, start=1)
    ],
    "edge_edits": [
        {"edit_id": -i, "model_id": -3, "src": src, "dst": dst, "score": score}
        for i, (src, dst, score) in enumerate(
            [(2, 5, None), (2, 5, 5.125), (2, 7, 5.14), (7, 5, None)], start=1
        )
    ],
    "stored_probabilities": _PROBABILITIES,
    "test_requests": [
        {"test_id": -1, "x": 0, "set1": [8, 8], "set2": [8, 5, 8]},
        {"test_id": -2, "x": -1, "set1": [], "set2": []},
    ],
}
