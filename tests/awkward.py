"""Extend a sample snapshot with synthetic zones and areas that cover malformed data and boundary conditions."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from morrowatt.functions.clock import target_day_bounds
from tests.builders import (
    CONSOLIDATED,
    DAY,
    DEFINITIVE,
    HOUR,
    NOW,
    PARIS_TZ,
    QUARTER,
    at,
    city,
    forecast,
    instants,
    make_location_payload,
    make_measurement,
    make_model_run,
    payload,
)

(
    HEALTHY,
    UNCONFIGURED,
    ZEROS,
    RAGGED,
    UNDATED,
    BRAND_NEW,
    BENCHMARK_ONLY,
    WEIGHTLESS,
    ISSUED_TODAY,
) = range(9001, 9010)
FULL_AREA, ZERO_WEIGHT_AREA, NEW_AREA, ABANDONED_AREA = range(9001, 9005)

# Synthetic examples of the malformed values that the sources produce.
EDGE_CASE_NUMERIC_STRINGS = [
    "ND",
    "",
    "NaN",
    "Infinity",
    "1e999",
    "1,5",
    "1 204",
    "12f",
    "0x10",
    " 12 ",
    "12.5",
    "+1e1",
    ".5",
    None,
]
EDGE_CASE_STATUS_LABELS = [
    None,
    "DONNÉES DÉFINITIVES",
    " données consolidées ",
    "Donnees definitives",
    "Données définitives",
]


def write_edge_case_snapshot(base_dir: Path, output_dir: Path) -> None:
    """Append edge-case rows to the tables in ``base_dir``, shuffle them and write them to ``output_dir``."""
    generator = _EdgeCaseGenerator()
    for name, extra_rows in generator.tables().items():
        base = pq.read_table(base_dir / f"{name}.parquet")
        table = pa.concat_tables(
            [base, pa.Table.from_pylist(list(extra_rows), base.schema)]
        )
        shuffled = table.take(
            generator.random.sample(range(table.num_rows), table.num_rows)
        )
        pq.write_table(shuffled, output_dir / f"{name}.parquet")


def synthetic_temperature(instant: datetime) -> float:
    """Return a temperature with yearly and daily seasonality plus a slow oscillation."""
    days = (instant - at("2024-01-15")) / DAY
    return round(
        12
        - 9 * math.cos(days * math.tau / 365)
        - 4 * math.cos(days * math.tau)
        + 3 * math.sin(days / 2),
        1,
    )


def synthetic_demand(instant: datetime) -> int:
    """Return a demand value based on the local hour, a weekend effect and heating load."""
    local_time = instant.astimezone(PARIS_TZ)
    base_demand = (
        1000
        - 150 * math.cos(local_time.hour * math.tau / 24)
        - 120 * (local_time.weekday() >= 5)
    )
    return round(base_demand + 25 * max(15 - synthetic_temperature(instant), 0))


class _EdgeCaseGenerator:
    def __init__(self) -> None:
        self.random = random.Random(7)
        self.ids = itertools.count(10**9)

    def tables(self) -> dict[str, Iterator[dict]]:
        history, history_copy = itertools.tee(self.history())
        realtime, realtime_copy = itertools.tee(self.realtime())
        return {
            "zones": self.zones(),
            "cities": self.cities(),
            "grid_history": history,
            "grid_realtime": realtime,
            "grid_exports": self.exports(),
            "weather_archive": self.archive(),
            "weather_forecasts": self.vintages(),
            "weather_payloads": self.payloads(),
            "forecast_log": self.log(),
            "forecast_batches": self.batches(),
            "model_runs": self.runs(),
            "history_publications": self.publications(history_copy, 9 * DAY),
            "realtime_publications": self.publications(realtime_copy, HOUR),
            "grid_superseded": self.superseded(),
            "weather_vintages": self.old_vintages(),
        }

    def row(
        self,
        zone_id: int,
        instant: datetime | None,
        demand: object,
        **overrides: object,
    ) -> dict:
        production = dict.fromkeys(
            [
                "nucleaire",
                "solaire",
                "hydraulique",
                "gaz",
                "charbon",
                "fioul",
                "bioenergies",
            ],
            9,
        )
        defaults = {
            **production,
            "taux_co2": 40,
            "prevision_j1": instant and synthetic_demand(instant) + 5,
        }
        return make_measurement(
            next(self.ids), instant, demand, zone_id, **(defaults | overrides)
        )

    def sometimes(self, value: object, probability: float = 0.8) -> object:
        return value if self.random.random() < probability else None

    def zones(self) -> Iterator[dict]:
        area_by_zone = {
            WEIGHTLESS: ZERO_WEIGHT_AREA,
            BRAND_NEW: NEW_AREA,
            BENCHMARK_ONLY: ABANDONED_AREA,
        }
        for zone_id in (
            HEALTHY,
            ZEROS,
            RAGGED,
            UNDATED,
            BRAND_NEW,
            BENCHMARK_ONLY,
            WEIGHTLESS,
            ISSUED_TODAY,
        ):
            bounds = {
                "min_mw": None if zone_id == RAGGED else 100.0,
                "max_mw": None if zone_id == ZEROS else 3000.0,
            }
            yield {
                "zone_id": zone_id,
                "area_id": area_by_zone.get(zone_id, FULL_AREA),
                **bounds,
            }

    def cities(self) -> Iterator[dict]:
        yield from (
            city(' Saint, "Été" ', FULL_AREA, 0, 3.0),
            city("basse", FULL_AREA, 2, 1.0),
        )
        yield from (
            city("plus", ZERO_WEIGHT_AREA, 0, 1.0),
            city("minus", ZERO_WEIGHT_AREA, 1, -1.0),
        )
        yield from (city("neuve", NEW_AREA), city("morte", ABANDONED_AREA))

    def history(self) -> Iterator[dict]:
        for instant in instants("2024-10-10", "2025-04-01"):
            if instant != at("2024-10-27 01:00"):
                nature = DEFINITIVE if instant < at("2024-11-01") else CONSOLIDATED
                yield self.row(
                    HEALTHY,
                    instant,
                    synthetic_demand(instant),
                    nature=nature,
                    eolien="7",
                )
        yield self.row(
            HEALTHY, at("2025-03-30 01:00"), 1, nature=CONSOLIDATED, heure="02:00"
        )
        for instant in instants("2025-01-01", "2025-01-25"):
            demand = (
                0
                if instant < at("2025-01-14")
                else synthetic_demand(instant) * (-1 if instant.day == 20 else 1)
            )
            yield self.row(
                ZEROS,
                instant,
                demand,
                nature=CONSOLIDATED,
                taux_co2=201 if instant.hour == 3 else 200,
            )
        for instant in instants("2025-03-24", "2025-04-02", QUARTER):
            for _ in range(self.random.choice([0, 0, 0, 1, 2])):
                overrides = {
                    "nature": self.random.choice(EDGE_CASE_STATUS_LABELS),
                    "eolien": self.random.choice(EDGE_CASE_NUMERIC_STRINGS),
                }
                time_overrides = self.random.choice(
                    [
                        {},
                        {},
                        {"heure": None},
                        {"heure": "02:15"},
                        {"date": "24/03/2025"},
                    ]
                )
                overrides["prevision_j1"] = self.sometimes(2000, 0.5)
                yield self.row(
                    RAGGED,
                    instant,
                    self.sometimes(synthetic_demand(instant)),
                    **overrides,
                    **time_overrides,
                )
        yield from [
            self.row(RAGGED, at("2024-03-02 07:00:30.5"), 800, nature=DEFINITIVE)
        ] * 500
        yield self.row(UNDATED, None, 5)

    def realtime(self) -> Iterator[dict]:
        for instant in instants("2025-03-27", "2025-05-04 22:00"):
            demand = (
                synthetic_demand(instant) * 0.98 if instant < NOW - 4 * HOUR else None
            )
            yield from (
                self.row(zone_id, instant, demand, eolien=7)
                for zone_id in (HEALTHY, ISSUED_TODAY)
            )
        for instant in instants("2025-04-20", "2025-05-01 23:00"):
            yield from (
                self.row(zone_id, instant, synthetic_demand(instant) + 0.5)
                for zone_id in (UNCONFIGURED, WEIGHTLESS)
            )
            yield self.row(BENCHMARK_ONLY, instant, None)
        for instant in instants("2025-03-29", "2025-04-27", 2 * QUARTER):
            if self.random.random() < 0.4 and not at("2025-04-10") < instant < at(
                "2025-04-12"
            ):
                yield from [
                    self.row(RAGGED, instant, self.sometimes(synthetic_demand(instant)))
                ] * self.random.choice([1, 2])
        yield self.row(BENCHMARK_ONLY, at("2025-02-03"), 900.0)
        yield self.row(UNDATED, None, 5.0)

    def publications(
        self, measurements: Iterator[dict], delay: timedelta
    ) -> Iterator[dict]:
        for row_id, instant in {
            row["row_id"]: row["date_heure"] for row in measurements
        }.items():
            published_at = (instant or NOW) + delay * self.random.choice([1, 1, 2, 3])
            yield from [
                {"row_id": row_id, "published_at": published_at}
            ] * self.random.choice([0, 2, *[1] * 98])

    def superseded(self) -> Iterator[dict]:
        for zone_id, instant in itertools.product(
            (HEALTHY, RAGGED), instants("2025-03-15", "2025-04-03")
        ):
            for _ in range(self.random.choice([1, 1, 2])):
                demand = self.sometimes(
                    synthetic_demand(instant) * self.random.uniform(0.96, 0.99), 0.98
                )
                published_at = instant + self.random.choice(
                    [QUARTER, HOUR, HOUR, HOUR * 999 ** (zone_id == RAGGED)]
                )
                yield self.row(zone_id, instant, demand, published_at=published_at)
        yield self.row(UNDATED, None, 5.0, published_at=NOW)

    def old_vintages(self) -> Iterator[dict]:
        for name, day_offset in itertools.product(
            (' Saint, "Été" ', "basse"), (*range(-3, 12), *range(15, 29))
        ):
            issue_date = date(2025, 3, 31) + day_offset * DAY
            archive_gap = (
                instants("2024-12-01", "2024-12-02") if day_offset == 20 else []
            )
            for instant in archive_gap + instants(
                f"{issue_date - DAY}", f"{issue_date + 3 * DAY}"
            ):
                reading = {
                    "time_utc": instant,
                    "city": name,
                    "temperature": synthetic_temperature(instant) - day_offset / 30,
                }
                yield from [{**reading, "issued": issue_date}] * self.random.choice(
                    [0, 2, *[1] * 48]
                )

    def exports(self) -> Iterator[dict]:
        sparse_times = instants("2025-04-23", "2025-04-26", QUARTER) + instants(
            "2025-05-01", "2025-05-02", QUARTER
        )
        for hours_ago in (1, 3, 2):
            fetched_at = NOW - hours_ago * HOUR
            for instant in instants("2025-04-27", "2025-05-03 07:00"):
                yield self.row(
                    HEALTHY,
                    instant,
                    str(synthetic_demand(instant) + hours_ago),
                    fetched_at=fetched_at,
                )
            for instant in sparse_times:
                for zone_id in (RAGGED, BRAND_NEW):
                    if self.random.random() < 0.15:
                        overrides = {
                            name: self.random.choice(EDGE_CASE_NUMERIC_STRINGS)
                            for name in ("eolien", "destockage_batterie")
                        }
                        raw_demand = self.random.choice(
                            [*EDGE_CASE_NUMERIC_STRINGS, *["950"] * 9]
                        )
                        yield from [
                            self.row(
                                zone_id,
                                instant,
                                raw_demand,
                                fetched_at=fetched_at,
                                **overrides,
                            )
                        ] * hours_ago
            yield self.row(UNDATED, None, "ND", fetched_at=fetched_at)
        yield self.row(ZEROS, at("2024-12-31 22:00"), "700", fetched_at=NOW)

    def archive(self) -> Iterator[dict]:
        times_by_city = {
            ' Saint, "Été" ': instants("2024-10-01", "2025-04-29"),
            "basse": instants("2024-10-01 05:00", "2024-12-01")
            + instants("2024-12-03 07:00", "2025-04-28"),
            "BASSE": instants("2025-04-01", "2025-04-02"),
            "plus": instants("2025-04-25", "2025-04-27"),
            "minus": instants("2025-04-25", "2025-04-27"),
            "morte": instants("2023-06-01", "2023-06-03")
            + instants("2024-12-20", "2025-01-02 12:00"),
        }
        for name, times in times_by_city.items():
            for instant in times:
                reading = {
                    "time_utc": instant,
                    "city": name,
                    "temperature": synthetic_temperature(instant) + len(name) / 10,
                }
                yield from [reading] * (2 if instant.hour == 5 else 1)
        yield {"time_utc": at("2024-02-01"), "city": "morte", "temperature": 99.0}

    def vintages(self) -> Iterator[dict]:
        for name, day_offset in itertools.product(
            (' Saint, "Été" ', "basse", "basse "), (27, 28, 30, 32, 33)
        ):
            issue_date = date(2025, 3, 31) + day_offset * DAY
            for instant in instants(
                f"{issue_date - 7 * DAY}", f"{issue_date + 3 * DAY}"
            ):
                reading = {
                    "time_utc": instant,
                    "city": name,
                    "temperature": synthetic_temperature(instant) + day_offset / 20,
                }
                yield from [{**reading, "issued": issue_date}] * (
                    2 if instant.hour == 5 else 1
                )

    def payloads(self) -> Iterator[dict]:
        def make_response(
            start: str, end: str, temperature_offset: float = 0.0
        ) -> dict:
            times = instants(start, end)
            return make_location_payload(
                times,
                [
                    synthetic_temperature(instant) + temperature_offset
                    for instant in times
                ],
            )

        def make_payload_row(
            body: object,
            kind: str = "archive",
            area_id: int = FULL_AREA,
            age: timedelta = HOUR,
        ) -> dict:
            return payload(next(self.ids), body, kind, area_id, NOW - age)

        yield from [
            make_payload_row([make_response("2025-04-20", "2025-05-03")] * 4)
        ] * 2
        yield make_payload_row(
            [make_response("2025-04-26", "2025-04-28", 5.0)] * 3, age=2 * HOUR
        )
        yield make_payload_row(
            [make_response("2025-04-26", "2025-05-06", 1.0)] * 3, "forecast"
        )
        yield make_payload_row(
            [make_response("2025-04-26", "2025-05-06", 2.0)] * 3,
            "forecast",
            age=2 * HOUR,
        )
        yield make_payload_row(
            [make_location_payload([], [])] * 3, "forecast", age=QUARTER
        )
        yield make_payload_row(
            make_response("2025-04-30", "2025-05-02", 3.0), "forecast", age=DAY
        )
        yield make_payload_row(make_response("2025-04-30", "2025-05-02"), "Archive")
        yield make_payload_row(
            make_response("2024-12-27", "2024-12-30"), area_id=ABANDONED_AREA
        )
        times = ["2025-04-30T01:00"] * 2 + [
            "2025-02-30T00:00",
            "2025-4-30T02:00",
            "2025-04-30T24:00",
            None,
        ]
        yield make_payload_row(
            make_location_payload(
                [*times, "2025-04-30T05:00"], [1, 2.5, 3, 4, 5, 6, None]
            ),
            area_id=NEW_AREA,
        )
        # Synthetic malformed response bodies.
        for body in (
            None,
            "",
            "[]",
            "null",
            '{"error": true}',
            "[{",
            [make_response("2025-04-30", "2025-05-01"), 7],
        ):
            yield make_payload_row(body, age=QUARTER)
        yield make_payload_row(
            [make_location_payload(times[:1], [1, 2])], "forecast", age=QUARTER
        )
        yield make_payload_row(
            make_location_payload(times[:1], ["9.5"]), "forecast", age=QUARTER
        )

    def issue(
        self, zone_id: int, issue_date: date, days: int = 1, **overrides: object
    ) -> Iterator[dict]:
        first_hour = target_day_bounds(issue_date)[0]
        last_hour = target_day_bounds(issue_date + (days - 1) * DAY)[1]
        for index in range((last_hour - first_hour) // HOUR + 1):
            target = first_hour + index * HOUR
            forecast_mw = synthetic_demand(target) // 50 * 50.0
            benchmark_mw = self.sometimes(synthetic_demand(target) + 9.0, 0.5)
            yield forecast(
                issue_date,
                target,
                forecast_mw,
                zone_id,
                benchmark_mw=benchmark_mw,
                **overrides,
            )

    def log(self) -> Iterator[dict]:
        issue_dates = [
            date(2024, 10, 26),
            date(2025, 3, 29),
            *[date(2025, 3, 31) + index * DAY for index in range(33)],
        ]
        for issue_date in issue_dates:
            for row in self.issue(
                HEALTHY, issue_date, days=2 if issue_date.day == 15 else 1
            ):
                actual_mw = self.random.choice(
                    [None, 0.0, *[row["forecast_mw"] + 11] * 8]
                )
                yield {**row, "actual_mw": actual_mw if issue_date.month < 5 else None}
        for zone_id, day in itertools.product(
            (RAGGED, UNCONFIGURED, 9999), (10, 24, 30)
        ):
            yield from self.issue(zone_id, date(2025, 4, day))
        yield from self.issue(
            ZEROS, date(2025, 1, 19), actual_mw=-900.0, benchmark_published_mw=950.0
        )
        yield from self.issue(ISSUED_TODAY, date(2025, 5, 3), days=5)

    def batches(self) -> Iterator[dict]:
        for zone_id, day in itertools.product((HEALTHY, BRAND_NEW), (2, 3)):
            for is_repair in (
                None,
                zone_id == HEALTHY,
                zone_id == HEALTHY and day == 2,
                False,
            ):
                first, *rest = self.issue(
                    zone_id, date(2025, 5, day), batch_id=next(self.ids)
                )
                yield from [{**first, "is_repair": is_repair}] * 2
                yield from rest[: self.random.randrange(15, 24)]

    def runs(self) -> Iterator[dict]:
        mape_pairs = [
            (6.0, 8.0),
            (4.0, 5.0),
            (7.0, 8.0),
            (3.0, None),
            (None, 8.0),
            (2.0, 9.0),
        ]
        for index in range(30):
            version = f"202501{self.random.randrange(1, 15):02}-{self.random.choice(['aaaaaa', 'c93b5e'])}"
            trained_at = at("2025-03-30") + self.random.randrange(30) * DAY
            yield make_model_run(
                next(self.ids),
                version,
                *mape_pairs[index % 6],
                HEALTHY,
                trained_at=trained_at,
            )
        yield make_model_run(next(self.ids), version, 9.0, 9.0, HEALTHY)
        yield make_model_run(
            next(self.ids),
            "20250101-aaaaaa",
            2.0,
            9.0,
            RAGGED,
            trained_at=at("2025-04-24 09:00"),
        )
        yield make_model_run(
            next(self.ids), "20250101-c93b5e", 2.0, 9.0, ZEROS, library_version="2.4.1 "
        )
        yield make_model_run(
            next(self.ids), "20250101-c93b5e", None, None, UNDATED, holdout=None
        )
        yield make_model_run(next(self.ids), "20250101-c93b5e", 2.0, 9.0, UNCONFIGURED)
