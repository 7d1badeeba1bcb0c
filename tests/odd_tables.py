"""Generators for small random input tables that respect key constraints and cover edge cases.

All data is synthetic, including the corrupted responses and log lines.
"""

from __future__ import annotations

import csv
import io
import math
from itertools import product
from random import Random
from macropanel.indicators import EXPORTS, MAIN_INDICATORS
from tests.helpers import (
    at,
    make_figure,
    make_observation,
    make_record,
    make_response_body,
    make_request_pages,
)

MAIN_IDS = [indicator.id for indicator in MAIN_INDICATORS]
EDGE_CASE_IDS = ["", "007", "a/b=c %41*", "Ünï {x}", 'it\'s "so"']
CODES = [f"C{number:02d}" for number in range(14)] + [
    "",
    "c01",
    "C01 ",
    "Ω",
    "\U0001d538",
    "nan",
]
REGIONS = [
    "North",
    "North",
    "North",
    'South, "far"',
    'South, "far"',
    " East ",
    "",
    "nan",
    None,
]
NAMES = ["Italy", "italy", "Australia", 'A "quoted", name', "", None, "x" * 500]
TIERS = ["Tier 1", "Tier 2", "unrated", "", None]
SECONDS_PER_DAY = 86_400


def _value(rng: Random) -> float:
    return rng.choice([0.0, -0.0, 100.0, 100.0, -150.0, *[rng.uniform(-9, 40)] * 12])


def _generate_registry(rng: Random) -> list[dict]:
    return [
        {
            "indicator_id": indicator_id,
            "table_name": rng.choice(["same", "two words", "a/b`c", f"table_{number}"]),
            "enabled": rng.random() < 0.8,
            "run_order": rng.randrange(4),
        }
        for number, indicator_id in enumerate(
            [*MAIN_IDS, *EDGE_CASE_IDS[:-1], "NO.DATA"]
        )
    ]


def _economies(rng: Random) -> list[dict]:
    rows = [
        {
            "code": code,
            "economy": rng.choice([*NAMES, "two\nlines"]),
            "region": rng.choice(REGIONS),
            "income_group": rng.choice(TIERS),
        }
        for code in [*CODES[1:], None]
    ]
    return rows + rng.sample(rows, 4)


def _generate_panel(rng: Random) -> list[dict]:
    rows = []
    for indicator_id in MAIN_IDS + EDGE_CASE_IDS[:-2] + EDGE_CASE_IDS[-1:]:
        years = range(
            2009 if indicator_id in MAIN_IDS else 2017, rng.choice([2020, 2021])
        )
        for code in CODES:
            default_region = rng.choice(REGIONS)
            for year in [year for year in years if rng.random() < 0.9]:
                region = default_region if rng.random() < 0.9 else rng.choice(REGIONS)
                row = make_figure(code, year, _value(rng), region, indicator_id)
                rows.append(row | {"country_name": rng.choice(NAMES)})
    return rows


def _generate_observations(rng: Random) -> list[dict]:
    dates = [
        *["2019", "2020", "2021"] * 6,
        "0999",
        "2021Q2",
        "",
        None,
        "2020\n",
        " 202",
        "٢٠٢٠",
    ]
    rows = []
    for obs_id in rng.sample(range(-5000, 5000), 900):
        is_hot_key = rng.random() < 1 / 3
        code = "C02" if is_hot_key else rng.choice([*CODES, None, " c03 ", "ω"])
        value = rng.choice([None, math.nan, math.inf, *[_value(rng)] * 9])
        offset_seconds = rng.randrange(-40, 80) * 10 * SECONDS_PER_DAY
        row = make_observation(
            obs_id,
            code,
            "2020" if is_hot_key else rng.choice(dates),
            value,
            offset_seconds,
        )
        row["landed_at"] = at(
            offset_seconds
            + rng.choice(
                [0, SECONDS_PER_DAY, SECONDS_PER_DAY + 1e-6, 300 * SECONDS_PER_DAY]
            )
        )
        row["country"] = rng.choice([None, {"value": rng.choice(NAMES)}])
        if not is_hot_key:
            indicator_id = rng.choice([*MAIN_IDS[:2] * 3, *EDGE_CASE_IDS, None])
            row["indicator"] = rng.choice([None, *[{"id": indicator_id}] * 9])
        rows.append(row)
    return rows + rng.choices(rows, k=60)


def _generate_records(
    rng: Random, indicator_id: str, year: int, codes: list[str]
) -> list[dict]:
    values = [rng.choice([None, *[_value(rng)] * 5]) for _ in codes]
    records = [
        make_record(code, year, value, indicator_id, rng.choice(NAMES))
        for code, value in zip(codes, values)
    ]
    return [*records, {"date": None, "value": 1, "unknown": [{"field": "\\"}]}]


def _generate_pages(rng: Random) -> list[dict]:
    terminal_bodies = [
        make_response_body([]),
        make_response_body(None),
        "[]",
        " [ {} ] ",
        '[{}, "none"]',
        "[{}, {}]",
    ]
    bad_responses = [
        None,
        (500, "oops"),
        (None, "[]"),
        (200, None),
        "",
        "[{}, [{}",
        "[] and more",
        "{}",
    ]
    requests = product(
        MAIN_IDS + EDGE_CASE_IDS, range(2019, 2024), (CODES[:12], CODES[12:])
    )
    rows = []
    for request_id, (indicator_id, year, codes) in enumerate(requests):
        allow_corruption = indicator_id in EDGE_CASE_IDS or year > 2021
        records = _generate_records(rng, indicator_id, year, codes)
        if allow_corruption and rng.random() < 0.2:
            records.append(
                records[1] | {"date": rng.choice([str(year), "2018", "20Q1"])}
            )
        total = len(records)
        bodies = [
            make_response_body(records[offset : offset + 3], total=total)
            for offset in range(0, total, 3)
        ]
        bodies += [
            rng.choice(terminal_bodies),
            rng.choice([None, None, bodies[0], "stray"]),
        ]
        if allow_corruption and rng.random() < 0.15:
            bodies[rng.randrange(3)] = rng.choice(bad_responses)
        elif indicator_id == EXPORTS.id:
            bodies[rng.randrange(1, 4)] = rng.choice(bad_responses[:3])
        rows += make_request_pages(request_id, year, *bodies, indicator_id=indicator_id)
    return rng.sample(rows, len(rows))


def _generate_attempts(rng: Random) -> list[dict]:
    bad_responses = [
        (503, ""),
        (429, ""),
        (404, "gone"),
        (206, "[]"),
        (200, "[{}, [{}"),
        (None, None),
    ]
    rows = []
    for page in _generate_pages(rng):
        responses = rng.choices(bad_responses, k=rng.choice([0, 0, 0, 0, 1, 2, 6]))
        responses += [(page["status"], page["body"]), (200, "[]")][: rng.randint(1, 2)]
        for attempt, (status, body) in enumerate(responses, rng.randint(1, 2)):
            rows.append(page | {"attempt": attempt, "status": status, "body": body})
    return rng.sample(rows, len(rows))


def _add_random_configs(events: list[dict], rng: Random) -> list[dict]:
    configs = [
        *(None, "null", '"text"', '[{"range": "in a list"}]', "{}"),
        *[
            '{"range": "2019:2021", "": ""}',
            ' { "" : "" , "range" : "2019\\u003a2021" } ',
        ]
        * 4,
        '{"range": "first", "path": "a\\"b\\\\", "range": "last"}',
        '{"range": "replaced", "range": 7, "path": {"range": "nested"}, "flag": true, "n": null}',
        '{"range": "7", "path": "{}", "flag": "true"}',
    ]
    return [row | {"config": rng.choice(configs)} for row in events]


def _generate_class_line(rng: Random) -> str:
    choices = ([*NAMES, "#1", "a\\"], CODES, REGIONS, TIERS, ["lending"], ["surplus"])
    fields = [rng.choice(options) for options in choices[: rng.randint(2, 6)]]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_class_lines(rng: Random) -> list[dict]:
    rows = []
    for file_id, edition in enumerate([2022, 2022, 2023, 2025, 2025]):
        lines = ["", "  ", ",,,,", *[_generate_class_line(rng) for _ in range(14)]]
        lines = ["\ufeffEconomy,Code,Region", *rng.sample(lines, len(lines))]
        for line_no, line in enumerate(lines, 1):
            rows.append(
                {
                    "file_id": file_id,
                    "edition": edition,
                    "line_no": line_no,
                    "line": line,
                }
            )
    return rng.sample(rows, len(rows))


def _generate_batches(rng: Random) -> tuple[list[dict], list[dict]]:
    batches, staged = [], []
    for batch_id in rng.sample(range(100), 16):
        method = rng.choice([*["insert", "upsert", "overwrite"] * 3, "Insert", None])
        indicator_id = rng.choice([MAIN_IDS[0], *EDGE_CASE_IDS])
        batches.append(
            {"batch_id": batch_id, "indicator_id": indicator_id, "load_method": method}
        )
        year = rng.choice([2019, 2022, 2023, -1])
        rows = [
            make_figure(
                code, year, rng.choice([None, _value(rng)]), rng.choice(REGIONS)
            )
            for code in rng.sample(CODES, rng.choice([0, 8, 8, 8, 20]))
        ]
        if rows and rng.random() < 0.3:
            rows.append({**rows[0], **rng.choice([{}, {"value": 1.5}, {"year": None}])})
        staged += [{**row, "batch_id": batch_id} for row in rows]
    return batches, [*staged, {"batch_id": 100}]
