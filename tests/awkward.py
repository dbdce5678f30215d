"""Edge-case data for a synthetic monitoring network. All names, responses and malformed strings are fictional.

The network spans the 180th meridian and its season spans New Year, so that bands and labels cross a year boundary.
"""

import json
import random
from datetime import date, datetime, timedelta

from phenorisk.plans.readings import MEASURE_CODES
from phenorisk.sources.schemas import FORECAST_MEASURES, WEATHER_MEASURES
from tests.tables import (
    build_forecast_response,
    build_forecast_day,
    append_input_file,
    build_station_response,
    write_tables,
)

FIRST_DAY = date(2024, 10, 1)
LAST_CAPTURE = date(2025, 2, 14)
LARGE_ID = 2**62 + 1
STATION_IDS = [1, 2, 3, 4, 5, 6, LARGE_ID]
MUNICIPALITY_IDS = [*range(1, 24), LARGE_ID]
ORPHAN_ID = 999

INVALID_BODIES = [
    None,
    "",
    " \n",
    "<html>busy</html>",
    "null",
    "[]",
    "{}",
    '"text"',
    '{"datos":[]}',
    '{"datos":"-"}',
    '{"datos":[{"parametro":"T"},',
    '{"datos":[{"parametro":"T"}]} trailing',
    "{'datos':[{'parametro':'T'}]}",
    '[{"datos":[{"parametro":"T"}]}]',
    '[{"prediccion":{"dia":[]}}]',
    '[{"prediccion":{"dia":[{"fecha":"soon"}]}}]',
    '{"prediccion":{"dia":[{"fecha":"2025-02-15T00:00:00"}]}}',
    '[{"prediccion":{"dia":[7]}}]',
]
NAMES = [
    "Alba",
    "alba",
    " Alba ",
    "Ávila",
    "Zuñ",
    'a,"b"',
    "",
    None,
    "～",
    "\U0001f350",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    generators = {
        "stations": _generate_stations,
        "municipalities": _generate_municipalities,
        "station_distances": _generate_station_distances,
        "plots": _generate_plots,
        "captures": _generate_captures,
        "capture_edits": _generate_capture_edits,
        "weather_daily": _generate_weather,
        "weather_payloads": _generate_weather_payloads,
        "weather_repairs": _generate_repairs,
        "forecasts": _generate_forecasts,
        "forecast_payloads": _generate_forecast_payloads,
        "predictions": _generate_predictions,
    }
    unique_key_tables = {
        "stations",
        "municipalities",
        "plots",
        "captures",
        "weather_repairs",
    }
    tables = {}
    for table_name, generate_rows in generators.items():
        rows = list(generate_rows(rng))
        rows += (
            []
            if table_name in unique_key_tables
            else rng.choices(rows, k=len(rows) // 10)
        )
        tables[table_name] = rng.sample(rows, len(rows))
    return tables


def write_partial_input(folder, table_name):
    """Write the edge-case tables with two thirds of ``table_name`` in two files; return the path and remaining rows."""
    tables = generate_edge_case_tables()
    rows = tables[table_name]
    data_dir = write_tables(folder, **(tables | {table_name: rows[0::3]}))
    append_input_file(data_dir, table_name, rows[1::3])
    return data_dir, rows[2::3]


def _randomly_null(rng, value, null_probability=0.05):
    return None if rng.random() < null_probability else value


def _random_date_near_last_capture(rng, days_before, days_after):
    return LAST_CAPTURE + timedelta(rng.randint(-days_before, days_after))


def _random_coordinates(rng):
    """Sample from a small set of coordinates to produce duplicate locations and tied distances."""
    return _randomly_null(rng, -17 + rng.randrange(4) / 20), _randomly_null(
        rng, rng.choice([179.5, 179.93, 179.98, -179.98, -179.9])
    )


def _generate_stations(rng):
    for station_id in [*STATION_IDS, 7]:
        yield station_id, rng.choice(NAMES), _randomly_null(
            rng, rng.randint(-250, 450), 0.15
        ), *_random_coordinates(rng)


def _generate_municipalities(rng):
    for municipality_id in MUNICIPALITY_IDS:
        station_id = {21: None, 22: ORPHAN_ID, 23: 7}.get(
            municipality_id, STATION_IDS[municipality_id % len(STATION_IDS)]
        )
        yield municipality_id, rng.choice(NAMES), _randomly_null(
            rng, rng.randint(-10, 900), 0.15
        ), station_id, *_random_coordinates(rng)


def _generate_station_distances(rng):
    for _ in range(120):
        yield rng.choice(MUNICIPALITY_IDS), rng.choice(
            [*STATION_IDS, ORPHAN_ID]
        ), _randomly_null(rng, rng.random() * 40), _randomly_null(rng, 7)


def _generate_plots(rng):
    for plot_id, municipality_id in enumerate(
        [1, 1, 1, 2, 3, 4, 5, 6, 8, 9, 12, 21, 22, LARGE_ID, None, ORPHAN_ID, 10], 1
    ):
        yield plot_id, rng.choice(NAMES), municipality_id


def _generate_captures(rng):
    yield 1, ORPHAN_ID, LAST_CAPTURE, 0
    yield 2, 1, date(1999, 6, 1), 4
    lag_days_by_plot = {4: 10, 5: 40}
    for capture_id in rng.sample(range(3, 2000), 700):
        plot_id = 1 if rng.random() < 1 / 3 else rng.choice([*range(2, 17), ORPHAN_ID])
        capture_date = _random_date_near_last_capture(
            rng, 110, -lag_days_by_plot.get(plot_id, 0)
        )
        yield capture_id, plot_id, capture_date, rng.choices(
            [0, 1, 2, 3, -1, 500], [80, 9, 3, 1, 3, 0.3]
        )[0]


def _generate_capture_edits(rng):
    raw_dates_by_origin = {
        "CSV": ["3/2/2025", "03/02/2025", "30/2/2025", "3/2/25", "3/2/2025\n"],
        "CSVL": ["20250203", "2025023", "20251301"],
        "BD": [
            "2025-2-3",
            "2025-02-03",
            " 2025-02-03",
            "2024-02-29",
            "2025-02-29",
            None,
        ],
        "API": ["2025-2-3T7:5:9", "2025-02-03T25:00:00", "2025-02-03 07:15:00"],
        "csv": ["2025-02-03 07:15:00", "3/2/2025"],
        None: ["2025-02-03 07:15:00", "2025-02-03 07:61:00", ""],
    }
    raw_counts = [
        "0",
        "1",
        "3",
        " 2 ",
        "+4",
        "-1",
        "007",
        "2.5",
        "",
        None,
        "two",
        "2147483648",
        "٣",
    ]
    for edit_id in range(1, 150):
        submitted_at = datetime(2025, 2, 15, edit_id % 24)
        origin = rng.choice(list(raw_dates_by_origin))
        operation = rng.choices(["add", "delete", "Add"], [6, 3, 1])[0]
        capture_id = _randomly_null(
            rng, rng.choice([rng.randint(3, 40), rng.randint(1990, 2010)])
        )
        plot_id = _randomly_null(rng, rng.choice([1, 2, 6, 15, 17, ORPHAN_ID]))
        yield edit_id, submitted_at, operation, capture_id, plot_id, rng.choice(
            raw_dates_by_origin[origin]
        ), origin, rng.choice(raw_counts)


def _generate_weather_row(rng, station_id, obs_date):
    row = {
        name: _randomly_null(rng, round(rng.uniform(-1, 101), 1))
        for name in WEATHER_MEASURES
    }
    temp_min = round(rng.uniform(2, 24), 1)
    typical_temps = (round(temp_min + rng.uniform(4, 18), 1), temp_min)
    edge_case_temps = [
        (temp_min, temp_min),
        (temp_min - 5, temp_min),
        (34.4, 10.1),
        (10.1, 10.1),
        (36.0, 35.0),
        (30.0, 29.9),
        (79.9, -99.9),
    ]
    temp_max, temp_min = (
        rng.choice(edge_case_temps) if rng.random() < 0.06 else typical_temps
    )
    row |= {
        "station_id": station_id,
        "obs_date": obs_date,
        "temp_max": _randomly_null(rng, temp_max),
        "temp_min": _randomly_null(rng, temp_min),
    }
    return row | ({"radiation": None} if station_id == 4 else {})


def _generate_weather(rng):
    lag_days_by_station = {2: 3, 3: 60}
    yield _generate_weather_row(rng, 1, date(2000, 1, 1))
    for station_id in [*STATION_IDS, ORPHAN_ID]:
        last_date = LAST_CAPTURE - timedelta(lag_days_by_station.get(station_id, -2))
        for offset in range((last_date - FIRST_DAY).days + 1):
            obs_date = FIRST_DAY + timedelta(offset)
            is_missing = rng.random() < 0.1 or (station_id == 5 and 100 < offset < 131)
            if not is_missing or obs_date in (last_date, LAST_CAPTURE):
                yield from (
                    _generate_weather_row(rng, station_id, obs_date)
                    for _ in range(rng.choices([1, 2], [19, 1])[0])
                )


def _generate_weather_payloads(rng):
    parameter_groups = {
        "T+TS": ("T", "TS", "t"),
        "Hr": ("Hr",),
        "P+Rg": ("P", "Rg"),
        "VV": ("VV", None),
    }
    codes = [
        *MEASURE_CODES.values(),
        ("P", "Max"),
        ("P", "Med"),
        ("t", "max"),
        ("T", None),
        (None, "Max"),
    ]
    edge_case_values = [
        "-",
        "",
        "12,5",
        " 3.1 ",
        "NaN",
        "Infinity",
        None,
        "1e1",
        "0.125",
        "-0.135",
        7,
        True,
        "5d",
    ]
    payload_id = 0
    for station_id in [1, 1, 1, *STATION_IDS, 7, ORPHAN_ID] * 2:
        # On this date, 02:00 falls in the daylight saving gap of the test session's time zone.
        fetched_at = datetime(2025, 3, 9, rng.randint(1, 3), rng.randrange(60))
        dates = [_random_date_near_last_capture(rng, 6, 8) for _ in range(4)] + [
            date(2025, 7, 20),
            date(2025, 7, 21),
            "2025-02-30",
        ]
        for group, parameters in parameter_groups.items():
            readings = [
                (
                    *code,
                    obs_date,
                    (
                        rng.choice(edge_case_values)
                        if rng.random() < 0.2
                        else f"{rng.uniform(-3, 35):.2f}"
                    ),
                )
                for obs_date in dates
                for code in codes
                for _ in range(rng.choice([0, 1, 1, 1, 2]) * (code[0] in parameters))
            ]
            payload_id += 1
            yield payload_id, station_id, fetched_at, group, _randomly_null(
                rng, build_station_response(*readings), 0.1
            )
    mixed_type_body = '{"datos":[3,null,{"parametro":"T","funcion_agregacion":"Max","fecha":"2025-03-01","valor":9,"x":[]}]}'
    for payload_id, body in enumerate([*INVALID_BODIES, mixed_type_body], 1000):
        yield payload_id, 2, datetime(2025, 3, 9, 2, 30), "T+TS", body


def _generate_repairs(rng):
    yield 100, 6, "delete", date(1900, 1, 1), date(2024, 11, 1), datetime(2025, 3, 1)
    yield 101, 7, "reload", date(1900, 1, 1), date(9999, 12, 31), datetime(2025, 3, 1)
    for repair_id in range(1, 30):
        start_date = _random_date_near_last_capture(rng, 12, 6)
        operation = rng.choices(["reload", "delete", "Delete"], [5, 4, 1])[0]
        end_date = start_date + timedelta(rng.randint(-2, 6))
        yield repair_id, rng.choice(
            [1, 2, ORPHAN_ID]
        ), operation, start_date, end_date, datetime(2025, 3, 1, rng.randrange(3))


def _generate_forecasts(rng):
    for municipality_id in [*MUNICIPALITY_IDS[:-3], ORPHAN_ID]:
        # Municipalities seven IDs apart share a station; some also share their forecast.
        forecast_rng = random.Random(
            municipality_id % 7
            if municipality_id % 7 in (1, 5)
            else municipality_id + 100
        )
        for offset in range(-1, 6):
            measures = [
                _randomly_null(forecast_rng, forecast_rng.randint(50, 350) / 10)
                for _ in FORECAST_MEASURES
            ]
            yield municipality_id, LAST_CAPTURE + timedelta(
                offset if offset < 5 else 400
            ), *measures
    yield 2, LAST_CAPTURE + timedelta(2), *(
        rng.randint(5, 35) for _ in FORECAST_MEASURES
    )


def _generate_forecast_payloads(rng):
    def generate_samples(field):
        return [
            {field: rng.choice([*range(30), 0.5, None, "", "calm"])}
            for _ in range(rng.choice([0, 1, 3, 8]))
        ]

    def generate_forecast_day():
        sections = {
            "temperatura": {
                "maxima": _randomly_null(rng, rng.randint(20, 36)),
                "minima": 12,
                "dato": generate_samples("value"),
            },
            "humedadRelativa": {
                "maxima": 90,
                "minima": _randomly_null(rng, 35),
                "dato": generate_samples("value"),
            },
            "probPrecipitacion": generate_samples("value"),
            "viento": rng.choices([generate_samples("velocidad"), "none"], [19, 1])[0],
        }
        included_sections = {
            name: section for name, section in sections.items() if rng.random() < 0.9
        }
        return build_forecast_day(
            _random_date_near_last_capture(rng, 3, 3), **included_sections
        )

    for payload_id in range(1, 60):
        body = build_forecast_response(*(generate_forecast_day() for _ in range(4)))
        if payload_id % 9 == 0:
            body = json.dumps([*json.loads(body), "second element"], indent=1)
        yield payload_id, rng.choice([*MUNICIPALITY_IDS, ORPHAN_ID]), datetime(
            2025, 2, rng.randint(12, 14), 23, 30
        ), body
    for payload_id, body in enumerate(INVALID_BODIES, 1000):
        yield payload_id, rng.choice(MUNICIPALITY_IDS), datetime(2025, 2, 15), body


def _generate_predictions(rng):
    for municipality_id in [*MUNICIPALITY_IDS, ORPHAN_ID]:
        for days_before in (-3, 0, 0, 2, 9, 17, 44, 46, 50):
            if rng.random() < 0.8:
                probability = _randomly_null(
                    rng, rng.choice([0.5, 0.9, round(rng.random(), 3)])
                )
                detected = _randomly_null(
                    rng, rng.randrange(2), 1.0 if municipality_id == 6 else 0.3
                )
                at_risk = int(probability is None or probability >= 0.5)
                yield municipality_id, LAST_CAPTURE - timedelta(
                    days_before
                ), probability, detected, at_risk
