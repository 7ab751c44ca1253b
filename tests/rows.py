"""Test row factories with defaults for the fields a test does not set. All names are fictional."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from decimal import Decimal

START_TIME = datetime(2025, 11, 27, 19, 30)
SESSION_ID = "20251127_120000"


def at(minutes: float) -> datetime:
    """Return ``START_TIME`` offset by the given number of minutes."""
    return START_TIME + timedelta(minutes=minutes)


def exact(number) -> Decimal | None:
    return None if number is None else Decimal(str(number))


def listing(
    listing_id,
    market_id="1.10",
    scanned=-10,
    start=0,
    dogs=(1, 2, 3),
    venue="Testford",
    **other,
):
    return {
        "listing_id": listing_id,
        "session_id": SESSION_ID,
        "scan_ts": at(scanned),
        "market_id": market_id,
        "sport": "Greyhound Racing",
        "market_type": "WIN",
        "market_name": "A6 480m",
        "market_start_time": f"{at(start).isoformat()}Z",
        "event_info": {
            "event_name": "Testford 27th Dec",
            "venue": venue,
            "country_code": "GB",
        },
        "runners": [
            {
                "selection_id": selection_id,
                "runner_name": f"{selection_id}. Dog {selection_id}",
                "metadata": {},
            }
            for selection_id in dogs
        ],
        **other,
    }


def snapshot(
    snapshot_id,
    market_id="1.10",
    taken=-2,
    prices=(2.5, 7.5, 15.0),
    winners=(),
    **other,
):
    """Build a market book snapshot with one runner per price and selection IDs starting at 1."""
    runners = [
        {
            "selection_id": selection_id,
            "status": (
                "WINNER"
                if selection_id in winners
                else "LOSER" if winners else "ACTIVE"
            ),
            "ex": {
                "available_to_back": (
                    [] if price is None else [{"price": price, "volume": 9.0}]
                )
            },
        }
        for selection_id, price in enumerate(prices, start=1)
    ]
    status = "CLOSED" if winners else "OPEN"
    book = dict(
        snapshot_id=snapshot_id,
        market_id=market_id,
        snapshot_ts=at(taken),
        status=status,
        runners=runners,
    )
    return book | other


def record(record_id, market_id="1.10", prices=(2.5, 7.5, 15.0), fetched=-1, **other):
    return {
        "record_id": record_id,
        "session_id": SESSION_ID,
        "fetch_time": at(fetched),
        "market_id": market_id,
        "market_name": "A6 480m",
        "venue": "Testford",
        "race_time": f"{START_TIME.isoformat()}.000Z",
        "status": "OPEN",
        "distance": 480,
        "race_grade": "A6",
        "runners": [
            {
                "selection_id": selection_id,
                "runner_name": f"Dog {selection_id}",
                "trap": selection_id,
                "ltp": price,
                "status": "ACTIVE",
            }
            for selection_id, price in enumerate(prices, start=1)
        ],
        **other,
    }


def entry(entry_id, market_id="1.10", selection_id=1, **other):
    return {
        "entry_id": entry_id,
        "session_id": SESSION_ID,
        "prediction_time": at(-1),
        "market_id": market_id,
        "selection_id": selection_id,
        "trap": 1,
        "odds": 7.5,
        "win_probability": 0.4,
        "race_time": START_TIME.isoformat(),
        **other,
    }


def log_file(file_path, content, saved=0, session_id=SESSION_ID):
    text = content if isinstance(content, str) else json.dumps(content, indent=2)
    return {
        "file_path": file_path,
        "session_id": session_id,
        "saved_at": at(saved),
        "json_text": text,
    }


def race(market_id="1.10", **other):
    return (
        dict(
            market_id=market_id,
            venue="Testford",
            race_time=START_TIME,
            fetch_time=at(-1),
            session_id=SESSION_ID,
        )
        | other
    )


def make_prediction(
    prediction_id, market_id="1.10", selection_id=1, odds=7.5, probability=0.4, **other
):
    return {
        "prediction_id": prediction_id,
        "market_id": market_id,
        "selection_id": selection_id,
        "runner_name": f"Dog {selection_id}",
        "venue": "Testford",
        "race_time": START_TIME,
        "race_grade": "A6",
        "runner_odds": exact(odds),
        "calibrated_prob": exact(probability),
        "prediction_time": at(-1),
        "session_id": SESSION_ID,
        **other,
    }


def bet(
    bet_id,
    market_id="1.10",
    selection_id=1,
    stake=10,
    odds=7.5,
    won=None,
    placed=-1,
    **other,
):
    """Build a bet row, settled as a win or loss unless ``won`` is None."""
    profit = (
        None
        if won is None
        else exact(stake) * (exact(odds) - 1) if won else -exact(stake)
    )
    return {
        "bet_id": bet_id,
        "market_id": market_id,
        "selection_id": selection_id,
        "stake": exact(stake),
        "runner_odds": exact(odds),
        "won": won,
        "profit": profit and round(profit, 2),
        "placed_time": at(placed),
        "result_checked_time": None if won is None else at(placed + 46),
        "session_id": SESSION_ID,
        **other,
    }


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


# Both models predict a 40% win probability for odds in (5, 10], 26% for odds above 10, and 10% otherwise.
SIMPLE_MODELS = [
    {
        "tree_id": tree_id,
        "model_name": name,
        "splits": [
            {"feature": "runner_odds", "border": 5.0},
            {"feature": "runner_odds", "border": 10.0},
        ],
        "leaf_values": [_log_odds(0.1), _log_odds(0.4), 0.0, _log_odds(0.26)],
    }
    for tree_id, name in enumerate(("base", "calibrator"))
]
