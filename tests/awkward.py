"""Small edge-case input tables covering ties, boundary values, nulls and malformed text.

All data is synthetic, including the deliberately corrupted values.
"""

import random
from datetime import date, timedelta

from tests.builders import (
    utc_datetime,
    make_feed_body,
    make_feed_response,
    format_feed_timestamp,
    hour,
    make_site,
    make_weather_response,
    make_workbook_row,
)

BAD_TIMES = (
    None,
    "",
    "2024-12-31T24:00:00Z",
    "2024-12-31T23:59:60Z",
    "2025-02-29T00:00:00Z",
    "2024-12-31 23:00:00Z",
    "2024-12-31T23:00:00",
    "2024-12-31T23:00:00z",
    "2024-12-31T23:00:00+00:00",
    "2024-12-31T23:00:00.0Z",
    "2024-12-31T23:00:00Z\n",
    " 2024-12-31T23:00:00Z",
    "2024-12-31T3:00:00Z",
)
BAD_DATES = (
    None,
    "",
    "2025-02-29",
    "2025-1-1",
    "2025-01-01 ",
    "01/01/2025",
    "２０２５-01-01",
)

# Covers both DST transitions, both ends of the lookback window, and a year boundary.
_ANCHOR_TIMES = (
    "2024-03-30T21",
    "2024-10-26T21",
    "2024-11-02T22",
    "2024-12-31T20",
    "2025-01-31T21",
)
_STEP_SECONDS = (1, 300, 1799, 1800, 3600, 3601, 5400, 5401, 10800, 10801, 86400)
_FUEL_CODES = (
    "WIND",
    "WIND",
    "CCGT",
    "CCGT",
    "NUCLEAR",
    "OIL",
    "PS",
    "INTFR",
    "INTNED",
)


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for anchor in _ANCHOR_TIMES:
        start = utc_datetime(anchor)
        for _ in range(30):
            start += timedelta(seconds=rng.choice(_STEP_SECONDS))
            is_calm = start.day % 4 in (1, 2)
            for delay in rng.sample(
                (0, 300, 3600, 86400, 200000), rng.choice((1, 1, 2, 4))
            ):
                key = {
                    "publish_time": format_feed_timestamp(
                        start + timedelta(seconds=delay)
                    ),
                    "start_time": format_feed_timestamp(start),
                    "settlement_date": start.date().isoformat(),
                    "settlement_period": start.hour * 2 + start.minute // 30 + 1,
                }
                edge_cases = (BAD_TIMES, BAD_TIMES, BAD_DATES, (None, 0, 50))
                for name, values in zip(list(key), edge_cases):
                    if rng.random() < 0.08:
                        key[name] = rng.choice(values)
                codes = rng.sample(
                    (*_FUEL_CODES, "wind", "WIND ", "", None), rng.randint(1, 12)
                )
                for code in codes:
                    mw = rng.choice(
                        (None, 0, 0, -100, 10, 100, 100, 900, rng.randint(-50, 9999))
                    )
                    rows += [key | {"fuel_type": code, "generation": mw}] * rng.choice(
                        (1, 1, 1, 3)
                    )
                if is_calm:
                    rows.append(key | {"fuel_type": "COAL", "generation": 50000})
    rng.shuffle(rows)
    return rows


def _generate_feed_responses(rng: random.Random, readings: list[dict]) -> list[dict]:
    revised = [
        row | {"generation": rng.choice((None, 0, 5000))} for row in readings[:200]
    ]
    pool = sorted(
        readings[:400] + revised + _generate_readings(rng)[:300],
        key=lambda row: str(row),
    )
    bodies = [
        make_feed_body(pool[start : start + 40]) for start in range(0, len(pool), 30)
    ]
    bodies += [None, "", "[]", "[{}]", "{}", "[null]", "[] []", bodies[0][:-9]]
    bodies += [
        '[{"generation": 1.0}]',
        '[{"fuelType": 7}]',
        '[{"settlementPeriod": 2147483648}]',
    ]
    statuses = (200,) * 8 + (206, None)
    return [
        make_feed_response(response_id, body, http_status=rng.choice(statuses))
        for response_id, body in enumerate(bodies)
    ]


def _record(rng: random.Random, ref_id: int) -> dict:
    return make_site(
        ref_id,
        operator=rng.choice((None, " ", "ÄB", "äb\xa0", "ab", *"cdefghijklmnop")),
        site_name=rng.choice(
            (None, "", "\xa0", "Éa Hill", " éa hill\xa0", "Ea Hill", "\tEa")
        ),
        technology_type=rng.choice(
            ("Wind Onshore",) * 6
            + ("Wind Offshore", "Wind Offshore ", "wind", " Wind", None)
        ),
        development_status=rng.choice(
            ("Operational",) * 8 + ("Operational ", "Abandoned", None)
        ),
        installed_capacity_mw=rng.choice(
            (None, 0.0, 0.1, 0.2, 0.3, 2.5, 2.5, -1.0, 400.0)
        ),
        number_of_turbines=rng.choice((None, 1, 2**31 - 1)),
        country=rng.choice((None, "North", "North", "South")),
        region=rng.choice((None, "", "Fens", "fens")),
        county=rng.choice((None, "Upper", "Lower")),
        x_coordinate=rng.choice((None, -0.5, 0.0, 0.0, 9999.9, 10000.0, 30000.0)),
        y_coordinate=rng.choice((None, 0.0, 0.0, 0.0, 10000.0, 20000.0)),
        date_operational=rng.choice(
            (
                None,
                date(2024, 4, 1),
                date(2024, 10, 31),
                date(2025, 1, 31),
                date(2025, 2, 1),
            )
        ),
    )


def _generate_register_changes(rng: random.Random, register: list[dict]) -> list[dict]:
    extract_dates = (
        date(2024, 12, 31),
        date(2025, 1, 31),
        *(date(2025, m, 28) for m in (2, 3, 4)),
    )
    rows = []
    for ref_id in range(len(register) - 60, len(register) + 20):
        versions = [_record(rng, ref_id), *register[ref_id : ref_id + 1]]
        for extract_date in rng.sample(extract_dates, rng.randint(0, 5)):
            rows += [
                rng.choice(versions) | {"extract_date": extract_date}
            ] * rng.choice((1, 2))
    rng.shuffle(rows)
    return rows


def _generate_weather(rng: random.Random) -> list[dict]:
    rows = []
    for response_id in range(120):
        start = utc_datetime(rng.choice(_ANCHOR_TIMES)) + timedelta(
            hours=rng.choice((0, 5, 30, 50))
        )
        hours = [
            hour(
                start
                + timedelta(minutes=rng.choice((60, 60, 60, 30)) * rng.randint(0, 14)),
                rng.choice(
                    (None, 0, 1.49, 1.5, 3.49, 3.5, 4, 5.5, 8.0, 10.1, 12, 12.1)
                ),
                windDirection={
                    "sg": rng.choice((None, 0, 15, 180, 345, 360)),
                    "other": 1,
                },
                airTemperature={
                    "other": rng.choice((1,) * 30 + ("n/a",)),
                    "sg": rng.random(),
                },
                pressure={"sg": rng.choice((None, 1000))},
            )
            for _ in range(rng.randint(0, 12))
        ]
        if rng.random() < 0.2:
            bad_fields = (
                {"time": format_feed_timestamp(start)},
                {"pressure": None},
                {"wavePeriod": {"SG": 1}},
            )
            hours.append(
                rng.choice((7, None, *(hour(start) | field for field in bad_fields)))
            )
        lead_time = timedelta(seconds=rng.choice((-40, 0, 0, 1, 21600, 40 * 3600)))
        row = make_weather_response(
            response_id, hours, point_id=rng.randint(0, 2), fetched_at=start - lead_time
        )
        row["longitude"] += 3.1 * row["point_id"]
        bad_bodies = [{"body": text} for text in (None, "[]", row["body"] + "}")]
        rows.append(row | rng.choice([{"http_status": None}, *bad_bodies] + [{}] * 30))
    return rows


def _generate_requests(rng: random.Random) -> list[dict]:
    rows = []
    for request_id in range(200):
        kind = rng.choice(
            ("generation", "history", "history", "forecast", "horizon", "History")
        )
        anchor = utc_datetime(rng.choice(_ANCHOR_TIMES))

        def make_bound(offset_hours: int) -> str | None:
            offset = timedelta(
                hours=rng.choice((0, 3, offset_hours)), seconds=rng.choice((0, -1))
            )
            timestamp = anchor + offset
            if rng.random() < 0.1:
                return rng.choice(BAD_TIMES + BAD_DATES)
            if kind == "history":
                return timestamp.date().isoformat()
            return format_feed_timestamp(timestamp)[:-1] + rng.choice(
                ("Z", "+00:00", "+01:00", "-03:30")
            )

        point_id = rng.choice((None, 0, 1, 2, 9))
        horizon = rng.choice((None, -5, 0, 2**31 - 1))
        rows.append(
            (request_id, kind, point_id, make_bound(-30), make_bound(60), horizon)
        )
    return rows


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    register = [_record(rng, ref_id) for ref_id in range(400)]
    return {
        "fuel_readings": readings,
        "feed_responses": _generate_feed_responses(rng, readings),
        "site_register": register,
        "register_changes": _generate_register_changes(rng, register),
        "register_workbooks": [
            make_workbook_row(index, body, http_status=status)
            for index, (status, body) in enumerate(
                [(200, b""), (404, b"gone"), (None, b"\xff")]
            )
        ],
        "weather_points": [(0, 50.0, -5.0), (1, 56.0, -3.5), (2, 56.0, -3.5)],
        "weather_responses": _generate_weather(rng),
        "forecast_responses": _generate_weather(rng),
        "download_requests": _generate_requests(rng),
    }
