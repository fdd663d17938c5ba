"""Column expressions for monetary amounts, volumes and banding."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,6)"
LITERS_TYPE = "decimal(15,3)"
TOTAL_LITERS_TYPE = "decimal(25,3)"


class Band(NamedTuple):
    """A labeled integer range with inclusive bounds."""

    key: int
    low: int
    high: int
    label: str


def to_money(amount: Column) -> Column:
    """Round an amount to a decimal of scale 6, so that sums don't depend on row order."""
    return F.coalesce(
        _millionths_to_money(_millionths(amount)), amount.cast(MONEY_TYPE)
    )


def sum_money(amount_col: str) -> Column:
    """Sum a column of amounts as decimals, rounding each to six places first."""
    return F.sum(to_money(F.col(amount_col)))


def split_amount(amount: Column) -> tuple[Column, Column]:
    """Encode a `to_money` amount as integer millionths or a decimal fallback; the other is null.

    Wide decimals are slow to sort and add. Sum the parts separately, then call
    `combine_amount_parts`.
    """
    millionths = _millionths(amount)
    return millionths, F.when(millionths.isNull(), amount.cast(MONEY_TYPE))


def combine_amount_parts(millionths: Column, decimal_part: Column) -> Column:
    """Combine the summed `split_amount` parts into the nearest double; null if both are null."""
    # Integers up to 2^53 are exactly representable as doubles, so the division rounds only once.
    fast_path = F.when(
        decimal_part.isNull() & (F.abs(millionths) < 2**53), millionths / 1e6
    )
    fallback = F.coalesce(
        _millionths_to_money(millionths) + zero_if_null(decimal_part), decimal_part
    )
    return F.coalesce(fast_path, fallback.cast("double"))


def _millionths(amount: Column) -> Column:
    """Convert an amount to integer millionths; null if too large or too close to a rounding tie.

    Casting a double to a decimal goes through a string, which costs more than pricing a sale line.
    """
    scaled = amount * 1e6
    rounded = F.rint(scaled)
    return F.when(
        (F.abs(scaled) < 1e11) & (F.abs(scaled - rounded) < 0.25),
        rounded.try_cast("bigint"),
    )


def _millionths_to_money(millionths: Column) -> Column:
    return (millionths * F.expr("0.000001BD")).cast(MONEY_TYPE)


def line_liters(quantity: Column, capacity: Column) -> Column:
    """Multiply quantity by liters per unit, treating a null capacity as 0."""
    return (quantity * F.coalesce(capacity, F.lit(0))).cast(LITERS_TYPE)


def discount_rate(percentage: Column | str) -> Column:
    """Convert a percentage to a fraction, treating null as 0."""
    return F.coalesce(percentage, F.lit(0)) / 100.0


def net_amount(gross: Column, rate: Column) -> Column:
    """Apply a discount rate to the gross amount, without rounding."""
    return gross * (1.0 - rate)


def get_band_key(value: Column, bands: Iterable[Band]) -> Column:
    """Return the key of the first band containing the value, or null if none does."""
    return F.coalesce(
        *[F.when(value.between(band.low, band.high), band.key) for band in bands]
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column name."""
    return [F.sum(column).alias(column) for column in columns]


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
