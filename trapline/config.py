"""Configuration and default values for the betting system."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from decimal import Decimal

# Delay between the race start and reading its result, so the exchange has time to settle the market.
RESULT_DELAY_MINUTES = 45

# Probability thresholds evaluated by the strategy searches, in percent.
THRESHOLDS_PCT = (20, 25, 30, 35, 40, 45, 50)

# Stake used in backtests for runners with no placed bet.
FLAT_STAKE = 10

# Fraction of runners selected by the betting optimizer.
TOP_SHARE = 0.15

# Default train/test split: models are trained on races before this date and tested on the rest.
TRAINING_CUTOFF = datetime(2025, 10, 1)

# Default betting start: strategies are validated on races before this date and bet on the rest.
BETTING_START = datetime(2025, 11, 24)

# Minimum sample sizes to report a segment, re-evaluate, assess performance and run a grid search.
MIN_BETS_TO_REPORT = 20
MIN_BETS_TO_REEVALUATE = 50
MIN_BETS_TO_ASSESS = 100
MIN_RACES_TO_SEARCH = 500

# Minimum sample size for a strategy derived from placed bets; kept low because few bets are placed.
MIN_VIABLE_BETS = 3


@dataclass(frozen=True)
class Band:
    """A range of decimal odds, with the minimum win probability and the stake for bets in that range."""

    min_odds: float
    max_odds: float
    min_probability: float
    stake: float

    def __post_init__(self) -> None:
        if self.min_odds > self.max_odds:
            raise ValueError(
                f"min_odds {self.min_odds} is above max_odds {self.max_odds}"
            )
        if not 0 <= self.min_probability <= 1:
            raise ValueError(
                f"min_probability must be from 0 to 1, not {self.min_probability}"
            )
        if self.stake < 0:
            raise ValueError(f"stake must not be negative, not {self.stake}")


@dataclass(frozen=True)
class BettingRule:
    """Criteria for betting on a race's top-ranked runner. Mid-range takes precedence where the bands overlap."""

    midrange: Band = Band(min_odds=5, max_odds=10, min_probability=0.35, stake=10)
    longshot: Band = Band(min_odds=10, max_odds=20, min_probability=0.25, stake=5)
    high_confidence: float = 0.30
    preferred_grades: tuple[str, ...] = ("HC", "A1", "A3", "A5", "A6", "A7", "A9", "D3")

    @property
    def bands(self) -> dict[str, Band]:
        """Odds bands keyed by strategy name, in order of precedence."""
        return {"MIDRANGE": self.midrange, "LONGSHOT": self.longshot}

    def with_thresholds(self, midrange: float, longshot: float) -> BettingRule:
        return replace(
            self,
            midrange=replace(self.midrange, min_probability=midrange),
            longshot=replace(self.longshot, min_probability=longshot),
        )

    def switched_off(self) -> BettingRule:
        """Return a copy with betting disabled: the same odds ranges, a minimum probability of 1 and a stake of 0."""
        disabled = dict(min_probability=1, stake=0)
        return replace(
            self,
            midrange=replace(self.midrange, **disabled),
            longshot=replace(self.longshot, **disabled),
        )


STANDARD_RULE = BettingRule()

RULE_VARIANTS = {
    "standard": STANDARD_RULE,
    "more_volume": STANDARD_RULE.with_thresholds(0.30, 0.25),
    "safer_longshot": STANDARD_RULE.with_thresholds(0.35, 0.30),
    "conservative": STANDARD_RULE.with_thresholds(0.40, 0.25),
}


@dataclass(frozen=True)
class CandidateStrategy:
    """A strategy to backtest: a SQL predicate on predictions, applied to all runners or only each race's top pick."""

    condition: str
    min_probability: float
    top_only: bool = False


CANDIDATE_STRATEGIES = {
    "any D5 runner from 30%": CandidateStrategy("race_grade = 'D5'", 0.30),
    "five-runner fields from 28%": CandidateStrategy("field_size = 5", 0.28),
    "top Novice runner from 35%": CandidateStrategy(
        "race_grade = 'Novice'", 0.35, top_only=True
    ),
}

# Expected win rate of each strategy in live betting.
EXPECTED_WIN_RATES = {"MIDRANGE": 0.35, "LONGSHOT": 0.25}

# Filters that select the markets to bet on.
SPORT = "Greyhound"
MARKET_TYPE = "WIN"
COUNTRIES = ("GB",)


@dataclass(frozen=True)
class Schedule:
    """The market scan interval, and how long before the race start the betting decision is made."""

    interval_minutes: int = 15
    target_minutes: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.target_minutes < self.interval_minutes:
            raise ValueError(
                f"the target ({self.target_minutes} min) must be at least 0 and below "
                f"the scan interval ({self.interval_minutes} min)"
            )


@dataclass(frozen=True)
class Bankroll:
    """A betting session's starting balance, maximum stake per race and stop-loss limit."""

    start: float = 200
    max_stake_pct: float = 5
    stop_loss_pct: float = 20

    @property
    def loss_limit(self) -> Decimal:
        """Stop-loss threshold as a negative amount. The session must stop when cumulative profit is at or below it."""
        return -Decimal(str(self.start)) * Decimal(str(self.stop_loss_pct)) / 100
