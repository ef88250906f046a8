"""Synthetic source tables with frequent ties, nulls, duplicates and edge-case strings.

Values are sampled from low-cardinality lists to force collisions between rows. The time windows
span the spring DST transition in the test session's time zone.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from rampside import columns as c
from rampside.sources import schemas
from tests.support import write_sources

START = datetime(2024, 3, 1, 8)
END = datetime(2024, 4, 20, 8)
TEST_SET_START = datetime(2024, 4, 1)
VALIDATION_WINDOW = (datetime(2024, 1, 1), datetime(2024, 3, 1, 8))
DST_GAP_START = datetime(2024, 3, 10, 2)

STUCK_FLIGHT = "STUCK"
NAN = float("nan")

# Synthetic, deliberately malformed strings.
EDGE_CASE_STRINGS = [
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf",
    "\r",
    " ",
    "NA",
    "null",
    "#1",
    "É1",
    "😀",
    "￮",
]

_ANCHOR_TIMES = [
    START,
    END,
    TEST_SET_START,
    DST_GAP_START,
    DST_GAP_START,
    START + timedelta(days=5),
    VALIDATION_WINDOW[0],
]
_AERODROMES = (
    ["XAAA"] * 6 + ["XBBB"] * 3 + ["YAAA", "XCCC", "XOUT", "xaaa", "XAAA ", "", None]
)
_RUNWAYS = ["05", "05", "05", "5", "23", "23", "18L", "18L", "18l", "", None]
_STANDS = ["A1", "A2", "B1", "BC7", "12", "a1"] * 6 + [
    "",
    None,
    None,
    *EDGE_CASE_STRINGS,
]
_MODELS = ["unimpeded_ramp", "unimpeded_ama", "impeded_ramp", "impeded_ama"]


def write_dirty_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all nine source tables and return their directory."""
    rng = random.Random(seed)
    flights = _generate_flights(rng)
    return write_sources(
        output_dir,
        airports=_airports(),
        aircraft_classes=[
            {"aircraft_type": aircraft_type, "category": category}
            for aircraft_type, category in [
                ("T1", "NB"),
                ("T2", "WB"),
                ("T3", "heli"),
                ("", "RJ"),
            ]
        ],
        flights=flights,
        runway_detections=_generate_detections(rng, flights),
        positions=_generate_positions(rng, flights),
        airline_messages=_generate_messages(rng, flights),
        undelayed_times=_generate_summaries(rng, flights),
        model_runs=_generate_runs(rng),
        run_metrics=_generate_run_metrics(rng),
    )


def _airports() -> list[dict]:
    defaults = {
        "start_time": START,
        "end_time": END,
        "surface_surveillance_available": True,
        "validate_start_time": VALIDATION_WINDOW[0],
        "validate_end_time": VALIDATION_WINDOW[1],
    }
    pinned_runs = [
        None,
        {"model_name": "impeded_ama", "run_id": "run3"},
        {"model_name": "impeded_ama", "run_id": "run4"},
        {"model_name": "impeded_ramp", "run_id": None},
    ]
    overrides = {
        "XAAA": {
            "excluded_runways": ["5", None, "5", "36"],
            "validate_default": "best",
        },
        "XBBB": {
            "test_set_start_time": TEST_SET_START,
            "validate_default": "most_recent",
        },
        "YAAA": {
            "surface_surveillance_available": False,
            "end_time": TEST_SET_START,
            "pinned_runs": pinned_runs,
        },
        "XCCC": {
            "test_set_start_time": VALIDATION_WINDOW[0],
            "validate_end_time": None,
        },
        "XNIL": {"excluded_runways": [], "validate_default": "newest"},
    }
    return [
        {c.AIRPORT: code, **defaults, **settings}
        for code, settings in overrides.items()
    ]


def _jitter_time(
    rng: random.Random, time: datetime | None, *offset_seconds: float | None
) -> datetime | None:
    offset = rng.choice(offset_seconds)
    return None if time is None or offset is None else time + timedelta(seconds=offset)


def _generate_milestones(rng: random.Random) -> list[datetime | None]:
    durations = (
        60,
        60,
        120,
        120,
        300,
        300,
        90.9,
        450,
        0.000001,
        0,
        -0.5,
        3599,
        3600,
        200_000,
    )
    first = rng.choice(_ANCHOR_TIMES) + timedelta(seconds=rng.randrange(-6, 13) * 300)
    first = _jitter_time(rng, first, 0, 0, 0, 1, 0.25, -3600)
    second = _jitter_time(rng, first, *durations)
    third = _jitter_time(rng, second, *durations)
    return [time if rng.random() > 0.08 else None for time in (first, second, third)]


def _generate_flights(rng: random.Random) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(-50, 5000), 1200):
        row = {
            "row_id": row_id,
            c.FLIGHT_ID: rng.choices(
                [f"F{rng.randrange(1500)}", STUCK_FLIGHT, ""], [85, 14, 1]
            )[0],
            "acid": rng.choice(["N1", "N2", "", None]),
            "carrier": rng.choice(
                ["AA", "AA", "BB", "BB", "aa", "missing_value", "", None]
            ),
            "aircraft_type": rng.choice(["T1", "T1", "T2", "T3", "T9", "t1", "", None]),
            c.DESTINATION: rng.choice(_AERODROMES),
            c.ORIGIN: rng.choice(_AERODROMES),
            **dict(zip(c.ARRIVAL_TIMES, _generate_milestones(rng))),
            **dict(zip(c.DEPARTURE_TIMES, _generate_milestones(rng))),
        }
        row[c.AIRLINE_PARKING] = _jitter_time(rng, row[c.LANDING], 600, None)
        row[c.AIRLINE_PUSHBACK] = _jitter_time(rng, row[c.TAKEOFF], -600, None)
        row[c.PLANNED_PUSHBACK] = _jitter_time(
            rng, row[c.PUSHBACK], 0, -300, -3000, None
        )
        for name in schemas.FLIGHTS.names:
            if name not in row:
                row[name] = rng.choice(_RUNWAYS if "runway" in name else _STANDS)
        rows.append(row)
    return rows + [row | {"row_id": 6000 + i} for i, row in enumerate(rows[:60])]


def _generate_detections(rng: random.Random, flights: list[dict]) -> list[dict]:
    return [
        {
            "detection_id": detection_id,
            c.FLIGHT_ID: rng.choice([flight[c.FLIGHT_ID]] * 9 + ["DANGLING"]),
            c.DESTINATION_IATA: flight[c.DESTINATION] and flight[c.DESTINATION][1:],
            c.ORIGIN_IATA: flight[c.ORIGIN] and flight[c.ORIGIN][1:],
            c.RUNWAY: rng.choice([*_RUNWAYS, None]),
            c.DEPARTURE_RUNWAY: rng.choice(["23", "", None]),
            c.LANDING: _jitter_time(rng, flight[c.LANDING], 0, -5, 0.5, None),
            c.TAKEOFF: _jitter_time(rng, flight[c.TAKEOFF], 0, 5, None),
            "points_on_runway": rng.choice([True, True, True, False, None]),
        }
        for detection_id, flight in enumerate(rng.choices(flights, k=1200))
    ]


def _generate_positions(rng: random.Random, flights: list[dict]) -> list[dict]:
    speeds = [4.0, 6.0, 8.0, 15.0, 20.0, 999.0, 3.9, -1.0, NAN, None]
    rows = [
        {
            c.FLIGHT_ID: flight[c.FLIGHT_ID],
            "report_time": _jitter_time(
                rng, flight[c.LANDING], -5, 0, 0.000001, 30, 60, 3600, None
            ),
            "system_id": rng.choice(["ASDEX", "ASDEX", "asdex", "ONBOARD", None]),
            "position_speed": rng.choice(speeds),
            c.SURFACE_SPEED: rng.choice(speeds),
        }
        for flight in rng.choices(flights, k=4000)
    ]
    return rows + rows[:200]


def _generate_messages(rng: random.Random, flights: list[dict]) -> list[dict]:
    rows = []
    for message_id, flight in enumerate(rng.choices(flights, k=3000)):
        landing = flight[c.LANDING]
        rows.append(
            {
                "message_id": message_id,
                c.FLIGHT_ID: flight[c.FLIGHT_ID],
                "message_type": rng.choice(["CREATE", "MODIFY", "", None]),
                "source_timestamp": _jitter_time(
                    rng, landing, -86400, -86401, -3600, -60, 60, None
                ),
                "record_timestamp": _jitter_time(
                    rng, landing, -50000, -3600, -900, -1, 0, 60, None
                ),
                c.AIRLINE_LANDING: _jitter_time(rng, landing, 0, 0, 60, -60, None),
                c.AIRLINE_PARKING: _jitter_time(
                    rng, landing, 120, 181, 209.9, 360, -120, None
                ),
            }
        )
    return rng.sample(rows + rows[:200], k=3200)


def _generate_summaries(rng: random.Random, flights: list[dict]) -> list[dict]:
    rows = []
    for summary_id, flight in enumerate(rng.choices(flights, k=900)):
        airport = rng.choice(["XAAA", "XAAA", "XBBB", "XOUT"])
        flight_columns = (
            "acid",
            c.DESTINATION,
            c.ORIGIN,
            c.PLANNED_PUSHBACK,
            c.TAKEOFF,
            c.PARKING,
        )
        conflict_id = f"U{rng.randrange(300)}"
        rows.append(
            {
                "summary_id": summary_id,
                c.AIRPORT: airport,
                c.FLIGHT_ID: rng.choice([f"U{rng.randrange(300)}"] * 30 + [""]),
                "isarrival": rng.choice(
                    [flight[c.DESTINATION] == airport] * 9 + [None]
                ),
                "isdeparture": rng.choice([flight[c.ORIGIN] == airport] * 9 + [None]),
                **{name: flight[name] for name in flight_columns},
                **{
                    name: rng.choice([60.0, 130.5, 0.0, NAN, None])
                    for name in c.UNDELAYED_TIMES
                },
                "flow_at_on": rng.choice(["NORTH", "", None, *EDGE_CASE_STRINGS]),
                "actual_gate_hold": rng.choice([30.0, NAN, None]),
                "associated_gate_conflict_gufi": rng.choice(
                    [conflict_id, conflict_id, conflict_id, "", None]
                ),
            }
        )
    return rows


def _generate_runs(rng: random.Random) -> list[dict]:
    params = [
        {"param_name": "n_estimators", "param_value": value}
        for value in ("50", None, "500")
    ]
    return [
        {
            "run_id": f"run{i}",
            "model_name": rng.choice(_MODELS),
            c.AIRPORT: rng.choice(["XAAA", "XAAA", "XBBB", "XOUT", None]),
            "run_status": rng.choice(["FINISHED"] * 4 + ["FAILED", "finished"]),
            "started_time": START,
            "registered_time": _jitter_time(rng, START, 1, 2, None),
            "params": rng.choice([None, [], [None, *rng.sample(params, k=2)]]),
        }
        for i in range(120)
    ]


def _generate_run_metrics(rng: random.Random) -> list[dict]:
    metric_names = [
        "rmse_test",
        "tilted_loss_test",
        "rmse_train",
        "baseline_rmse_test",
        "RMSE_test",
    ]
    return [
        {
            "run_id": f"run{rng.randrange(130)}",
            "metric_name": rng.choice(metric_names),
            "metric_value": rng.choice(
                [1.0, 1.0000001, 2.5, 0.0, -3.0, 1e300, float("inf"), NAN]
            ),
            "logged_time": _jitter_time(rng, START, 1, 2),
        }
        for _ in range(1200)
    ]
