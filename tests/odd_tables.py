"""Generate small random tables of edge cases that still satisfy their key constraints.

Covers nulls in nullable columns, ties, boundary values, exact duplicates, key skew (one hot market
and one hot session), and timestamps around daylight saving transitions. All data is synthetic,
including the deliberately malformed JSON.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import count

from tests.rows import exact
from trapline.operators.features import MODEL_FEATURES, CATEGORICAL_FEATURES

VENUES = ["Testford"] * 8 + [
    "TESTFORD",
    "Testford ",
    "Old/New Park",
    "Éire Vale",
    "ÉIRE VALE",
    "",
    "V" * 51,
]
GRADES = ["A6"] * 5 + ["D5", "HC", "a6", "", "G" * 21]
SESSIONS = ["20250309_023000"] * 4 + [
    "20251102_013000",
    "20250230_000000",
    "manual run",
    "",
    "s=1/2",
]
RUNNER_NAMES = [
    "Fast Dog",
    ' "Quoted", dog ',
    "Back\\slash\\",
    "Two\nlines",
    "Old\r\nline",
    "Señor 🐕",
    "",
    "N" * 101,
]
NAME_PREFIXES = ["", "", "3. ", "3.", "03.  ", "0. ", "3 ", "99999999999. ", "9. "]
TRAP_METADATA = ["", "4", "07", "0", "4R", " 4", "-1", "99999999999", None]
MARKET_NAMES = [
    "A6 480m",
    "d3 299m",
    "Gr5/6 300m",
    "grade 5 500m",
    "or3 650m",
    "éA6 HC",
    "A6_ 99999999999m 480m",
    "R3 480M",
    "Heat 1 A5",
    "A123",
    "",
    "A6 " + "x" * 200,
]
PRICES = [
    1.01,
    1.79,
    1.8,
    2.5,
    4.0,
    4.99,
    5.0,
    5.0,
    7.5,
    7.5,
    10.0,
    10.01,
    12.25,
    20.0,
    20.01,
    30.0,
    0.0,
]
PROBABILITIES = [
    0,
    0.05,
    0.199999,
    0.2,
    0.25,
    0.3,
    0.3,
    0.35,
    0.35,
    0.4,
    0.45,
    0.5,
    0.612345,
    1,
]
START_TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 0),
    datetime(2025, 8, 31, 23, 59, 59, 999999),
    datetime(2025, 10, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 11, 30, 23, 15),
]
INVALID_TIMESTAMPS = [
    "",
    "TBC",
    "2025-11-31T10:00:00Z",
    "2025-11-02 01:30:00",
    "2025-11-02T01:30:00+01:00",
    "2025-11-02T24:00:00",
]
SCAN_OFFSETS_SECONDS = [-4000, -961, -960, -900, -600, -600, -300, -60, -59.5, 0, 30]
BOOK_OFFSETS_SECONDS = [
    -9000,
    -900,
    -181,
    -120,
    -61,
    -60,
    -60,
    -59.999999,
    0,
    2699.999999,
    2700,
    2700,
    4000,
]


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.ids = count(1)
        self.markets = {
            f"1.{number}{suffix}": self.choice(START_TIMES)
            for number in range(1, 121, 2)
            for suffix in ("", "0")
        }

    def maybe(self, values, null_rate: float = 0.08):
        return None if self.random() < null_rate else self.choice(values)

    def some_markets(self, size: int) -> list[tuple[str, datetime]]:
        return self.sample(sorted(self.markets.items()), size)

    def dogs(self) -> list[int]:
        return self.sample(range(1, 9), self.choice([0, 1, 2, 6, 6, 6, 8]))

    def time_text(self, timestamp: datetime) -> str | None:
        return (
            self.maybe(INVALID_TIMESTAMPS)
            if self.random() < 0.1
            else timestamp.isoformat() + self.choice(["", "Z", "+00:00"])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 4)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def listing(self, market: str, start: datetime) -> dict:
        event = {
            "event_name": self.maybe(
                ["Testford 27th Nov", "Maiden Stakes", "Testford"]
            ),
            "venue": self.maybe(VENUES),
            "country_code": self.maybe(["GB"] * 12 + ["gb", "IE"], 0.03),
        }
        runners = [
            {
                "selection_id": selection_id,
                "runner_name": self.maybe(
                    [self.choice(NAME_PREFIXES) + self.choice(RUNNER_NAMES)]
                ),
                "metadata": self.maybe(
                    [
                        {},
                        {
                            key: self.choice(TRAP_METADATA)
                            for key in ("CLOTH_NUMBER", "STALL_DRAW")
                        },
                    ]
                ),
            }
            for selection_id in self.dogs()
        ]
        return {
            "listing_id": next(self.ids),
            "session_id": self.choice(SESSIONS),
            "scan_ts": start + timedelta(seconds=self.choice(SCAN_OFFSETS_SECONDS)),
            "market_id": market,
            "sport": self.maybe(["Greyhound Racing"] * 12 + ["greyhounds"], 0.03),
            "market_type": self.maybe(["WIN"] * 12 + ["PLACE"], 0.03),
            "market_name": self.maybe(MARKET_NAMES),
            "market_start_time": self.time_text(
                start + timedelta(minutes=self.choice([0, 0, 0, 1, -2]))
            ),
            "event_info": self.maybe([event], 0.03),
            "runners": self.maybe([runners], 0.03),
        }

    def snapshot(self, market: str, start: datetime) -> dict:
        def make_price_ladder():
            offers = [
                {"price": self.maybe([*PRICES, 10.125]), "volume": 1.0}
                for _ in range(self.choice([0, 1, 2, 2, 2]))
            ]
            return self.maybe([{"available_to_back": self.maybe([offers], 0.03)}], 0.03)

        statuses = ["ACTIVE", "ACTIVE", "REMOVED", "LOSER", "WINNER", "winner"]
        runners = [
            {
                "selection_id": selection_id,
                "status": self.maybe(statuses),
                "ex": make_price_ladder(),
            }
            for selection_id in self.dogs()
        ]
        return {
            "snapshot_id": next(self.ids),
            "market_id": market,
            "snapshot_ts": start + timedelta(seconds=self.choice(BOOK_OFFSETS_SECONDS)),
            "status": self.maybe(["OPEN", "CLOSED"]),
            "runners": self.maybe([runners], 0.03),
        }

    def context(self) -> dict:
        return {
            "venue": self.maybe(VENUES),
            "race_grade": self.maybe(GRADES),
            "distance": self.maybe([299, 300, 480, 480, 500, 650]),
        }

    def record(self, market: str, start: datetime) -> dict:
        prices = self.choice([PRICES, PRICES, PRICES, [3.3], [None], [0.0]])
        runners = [
            dict(
                selection_id=selection_id,
                runner_name=self.maybe(RUNNER_NAMES),
                trap=self.maybe(range(11)),
                ltp=self.maybe(prices),
            )
            for selection_id in self.dogs()
        ]
        return {
            "record_id": next(self.ids),
            "session_id": self.choice(SESSIONS),
            "fetch_time": start - timedelta(minutes=self.choice([1, 1, 2])),
            "market_id": market,
            "market_name": self.maybe(MARKET_NAMES),
            "country_code": self.maybe(["GB"] * 9 + ["GBGBGB"]),
            "race_time": self.time_text(start),
            "status": self.maybe(["OPEN", "SUSPENDED"], 0.3),
            "runners": runners,
            **self.context(),
        }

    def entry(self, market: str, start: datetime) -> dict:
        return {
            "entry_id": next(self.ids),
            "session_id": self.choice(SESSIONS),
            "prediction_time": start - timedelta(minutes=self.choice([1, 1, 2])),
            "market_id": self.maybe([market]),
            "selection_id": self.maybe(range(1, 5)),
            "runner_name": self.maybe(RUNNER_NAMES),
            "trap": self.maybe(range(10)),
            "odds": self.maybe([*PRICES, 10.125, 1e9]),
            "win_probability": self.maybe([*PROBABILITIES, 0.0078125, -1, 35]),
            "win_probability_raw": self.maybe([*PROBABILITIES, 1e5]),
            "race_time": self.time_text(start),
            "num_runners": self.maybe([5, 6]),
            **self.context(),
        }

    def race(self, market: str, start: datetime) -> dict:
        winner = self.maybe(range(1, 9), 0.5)
        result = dict(
            winner_selection_id=winner,
            winner_name=self.maybe(RUNNER_NAMES),
            result_checked_time=start,
        )
        return {
            "market_id": market,
            "race_time": start,
            "fetch_time": start - timedelta(minutes=self.choice([0, 1])),
            "num_runners": self.maybe([5, 6]),
            "status": self.maybe(["OPEN"]),
            "session_id": self.maybe(SESSIONS),
            **self.context(),
            "venue": self.choice(VENUES),
            **(result if winner else {}),
        }

    def predictions(self, market: str, start: datetime) -> list[dict]:
        prices, probabilities = (
            self.choice([values] * 8 + [[None], values[5:6]])
            for values in (PRICES, PROBABILITIES)
        )
        return [
            {
                "prediction_id": next(self.ids),
                "market_id": market,
                "selection_id": selection_id,
                "runner_name": self.maybe(RUNNER_NAMES),
                "race_time": start,
                "field_size": self.maybe([5, 6, 6]),
                "trap": self.maybe(range(1, 9)),
                "runner_odds": exact(self.maybe(prices)),
                "base_prob": exact(self.maybe(PROBABILITIES)),
                "calibrated_prob": exact(self.maybe(probabilities)),
                "prediction_time": start,
                "session_id": self.maybe(SESSIONS),
                "won": self.maybe([True, False, False, False, False]),
                **self.context(),
            }
            for selection_id in self.dogs()
        ]

    def bet(self, market: str, start: datetime) -> dict:
        won = self.maybe([True] + [False] * 7, 0.2)
        stake = exact(self.choice([0, 0.01, 2.5, 5, 10, 10, 25]))
        odds = exact(self.maybe(PRICES))
        return {
            "bet_id": f"B{next(self.ids)}",
            "market_id": market,
            "selection_id": self.randint(1, 8),
            "runner_name": self.maybe(RUNNER_NAMES),
            "runner_odds": odds,
            "stake": stake,
            "strategy": self.maybe(["MIDRANGE", "MIDRANGE", "LONGSHOT", "midrange"]),
            "win_probability": exact(self.maybe(PROBABILITIES)),
            "won": won,
            "profit": self.maybe(
                [odds and round(stake * (odds - 1), 2) if won else -stake], 0.03
            ),
            "result_checked_time": self.maybe(
                [start + timedelta(minutes=m) for m in (-30, 45, 45, 60)]
            ),
            "placed_time": start - timedelta(minutes=self.choice([0, 1, 1])),
            "session_id": self.maybe(SESSIONS),
            "dry_run": self.maybe([True, False]),
            **self.context(),
        }

    def log_file(self, bets: list[dict]) -> dict:
        def to_log_record(bet: dict) -> dict:
            values = {
                **{
                    key: bet[key]
                    for key in ("selection_id", "runner_name", "strategy", "won")
                },
                **{
                    key: bet[key] and float(bet[key])
                    for key in ("runner_odds", "stake", "profit", "win_probability")
                },
                "bet_id": bet["bet_id"] + self.choice(["", "", "x"]),
                "market_id": self.choice([bet["market_id"]] * 4 + ["9.9"]),
                "status": self.choice(["SIMULATED"] * 6 + ["ERROR"]),
                "placed_time": self.time_text(bet["placed_time"]),
                "returns": self.choice([0, 64.00000000000001, 50.625]),
                "winner_selection_id": self.maybe([1], 0.3),
                "api_response": {"status": "ERROR", "stake": [1, {"won": True}]},
            }
            return {key: value for key, value in values.items() if self.random() > 0.05}

        return self.saved(
            [
                to_log_record(bet)
                for bet in self.choices(bets[:40], k=self.choice([0, 3, 12]))
            ]
        )

    def record_file(self, rows: list[dict], time_key: str) -> dict:
        """Build a log file row from race records or prediction log entries, randomly dropping keys and setting winners."""

        def drop_random_keys(values: dict) -> dict:
            return {
                key: value
                for key, value in values.items()
                if key == "selection_id" or self.random() > 0.07
            }

        def to_log_record(row: dict) -> dict:
            overrides = {
                time_key: self.time_text(row[time_key]),
                "runners": [*map(drop_random_keys, row.get("runners", []))],
            }
            return drop_random_keys(
                row | overrides | {"winner_selection_id": self.maybe([1, 2], 0.5)}
            )

        return self.saved(
            [
                to_log_record(row)
                for row in self.choices(rows[:70], k=self.choice([0, 5, 30]))
            ]
        )

    def saved(self, records: list[dict]) -> dict:
        text = json.dumps(records, default=float)
        malformed_texts = [
            text[: len(text) // 2],
            text[:-1],
            "",
            text + text,
            '{"bet_id": "B1"}',
            "null",
        ]
        return {
            "file_path": f"log_{next(self.ids)}.json",
            "session_id": self.choice(SESSIONS),
            "saved_at": self.choice(START_TIMES),
            "json_text": (
                self.choice(malformed_texts) if self.random() < 0.3 else f" {text}\n"
            ),
        }

    def tree(self, model_name: str) -> dict:
        def make_split(feature: str) -> dict:
            if feature in CATEGORICAL_FEATURES:
                return {
                    "feature": feature,
                    "category": self.choice(["TEST", "ÉIRE", "A6", "Unknown", ""]),
                }
            return {
                "feature": feature,
                "border": self.choice([-1, 0, 0.5, 0.8, 2, 4.5, 9, 480]) + 0.000137,
            }

        features = self.choices(
            [*MODEL_FEATURES, *["runner_odds"] * 6], k=self.choice([1, 3, 9])
        )
        leaves = [self.randint(-40, 36) / 128 for _ in range(2 ** len(features))]
        return dict(
            tree_id=next(self.ids),
            model_name=model_name,
            splits=[*map(make_split, features)],
            leaf_values=leaves,
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    race_markets = generator.some_markets(80)
    bets = [
        generator.bet(*market) for market in generator.choices(race_markets[:50], k=500)
    ]
    sessions = [
        dict(
            session_id=session_id,
            started_at=START_TIMES[0],
            ended_at=ended_at,
            scan_interval_minutes=scan_interval,
            target_minutes_before_race=target_minutes,
        )
        for session_id, ended_at, scan_interval, target_minutes in [
            (SESSIONS[0], None, None, None),
            ("20251102_013000", START_TIMES[1], 5, 3),
            ("manual run", None, 1, 1),
            ("idle", None, 15, 1),
        ]
    ]
    tracks = [
        dict(
            track_id="T2",
            track_name="Testford",
            runup_index=0.1,
            first_bend_tightness_index=0.1,
        ),
        dict(
            track_id="T1",
            track_name="testford",
            runup_index=0.5,
            first_bend_tightness_index=0.6,
        ),
        dict(track_id="T3", track_name="ÉireVale", country="IRL", runup_index=0.49),
    ]
    tables = dict(
        market_catalogue=generator.with_copies(
            [generator.listing(*market) for market in generator.some_markets(100) * 3]
        ),
        market_books=generator.with_copies(
            [
                generator.snapshot(*market)
                for market in generator.some_markets(110) * 6 + race_markets[:1] * 300
            ]
        ),
        race_records=generator.with_copies(
            [generator.record(*market) for market in generator.some_markets(60) * 3]
        ),
        prediction_log=generator.with_copies(
            [generator.entry(*market) for market in generator.some_markets(40) * 8]
        ),
        bet_log_files=[generator.log_file(bets) for _ in range(40)],
        races=[generator.race(*market) for market in race_markets],
        predictions=[
            row
            for market in generator.some_markets(115)
            for row in generator.predictions(*market)
        ],
        bets=bets,
        sessions=sessions,
        tracks=tracks,
        model_trees=[
            generator.tree(model_name) for model_name in ("base", "calibrator") * 20
        ],
    )
    return tables | dict(
        race_log_files=[
            generator.record_file(tables["race_records"], "fetch_time")
            for _ in range(30)
        ],
        prediction_log_files=[
            generator.record_file(tables["prediction_log"], "prediction_time")
            for _ in range(30)
        ],
    )
