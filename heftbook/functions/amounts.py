"""Column expressions for prices, volumes and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of the `direction` column: the side of a position, or buy and sell for a trade.
LONG = "Long"
SHORT = "Short"

MONEY_DECIMALS = 4


def is_finite(price_col: str) -> Column:
    """Check that a price is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(price_col) < float("inf")


def is_positive(price_col: str) -> Column:
    """Check that a price is finite and greater than zero."""
    return (F.col(price_col) > 0) & is_finite(price_col)


def finite_or_null(price_col: str) -> Column:
    """Replace NaN and infinite prices with null."""
    return F.when(is_finite(price_col), F.col(price_col))


def signed_volume(volume_col: str) -> Column:
    """Return the volume signed by the row's direction, or zero if the direction is unknown."""
    volume = F.col(volume_col).cast("bigint")
    direction = F.col("direction")
    return (
        F.when(direction == LONG, volume).when(direction == SHORT, -volume).otherwise(0)
    )


def position_direction(net_volume: Column) -> Column:
    """Return the direction of a non-zero position."""
    return F.when(net_volume > 0, LONG).otherwise(SHORT)


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum `amount` over the rows that match `condition`, returning zero if none match."""
    return F.sum(F.when(condition, amount).otherwise(0))


def round_money(amount: Column) -> Column:
    """Round a monetary amount for reporting."""
    return F.round(amount, MONEY_DECIMALS)
