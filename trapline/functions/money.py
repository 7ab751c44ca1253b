"""Expressions for monetary amounts. Amounts are decimals and are always rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_divide

from trapline.functions.expressions import ColumnExpr, column

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(18,2)"


def total(amount: str, where: str = "true") -> str:
    """Return a SQL aggregate that sums ``amount`` over rows matching ``where``, defaulting to 0 instead of null."""
    return f"CAST(coalesce(sum(IF({where}, {amount}, NULL)), 0) AS {TOTAL_TYPE})"


def payout(won: str = "won", stake: str = "stake", odds: str = "runner_odds") -> str:
    """Return a SQL expression for a bet's payout, including the stake; null if pending or won at unknown odds."""
    gross_return = f"{stake} * CAST({odds} AS DECIMAL(20,10))"
    return f"CAST(CASE WHEN {won} THEN {gross_return} WHEN NOT ({won}) THEN 0 END AS {AMOUNT_TYPE})"


def percent(numerator: ColumnExpr, denominator: ColumnExpr) -> Column:
    """Compute ``100 * numerator / denominator`` as a double; null if the denominator is 0."""
    return try_divide(
        column(numerator).cast("double") * 100, column(denominator).cast("double")
    )


def rounded_percent(
    numerator: ColumnExpr, denominator: ColumnExpr, decimal_type: str
) -> Column:
    """Compute ``100 * numerator / denominator`` in decimal arithmetic, so exact halves round correctly."""
    return try_divide(
        column(numerator).cast(TOTAL_TYPE) * 100, column(denominator).cast(TOTAL_TYPE)
    ).cast(decimal_type)


def to_cents(amount: str) -> str:
    """Return a SQL expression for an amount in integer cents, which sum much faster than high-precision decimals."""
    return f"CAST(({amount}) * 100 AS BIGINT)"


def from_cents(cents: str) -> str:
    return f"CAST(({cents}) * 0.01 AS {TOTAL_TYPE})"
