"""Exact decimal arithmetic for monetary amounts, and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tillhouse.schemas import USD_TOTAL_TYPE

# The widest decimal type that Spark can multiply by an FX rate without losing scale.
AMOUNT_TYPE = "decimal(25,2)"


def line_amount() -> Column:
    """Return `quantity` times `unit_price`, in the order's currency."""
    return col("quantity") * col("unit_price")


def to_usd(amount: Column) -> Column:
    """Convert an amount to USD, without rounding, using the `currency` and `eur_usd` columns.

    Only an exact 'EUR' match is converted, yielding null if the rate is missing. All other
    currencies pass through unchanged.
    """
    amount = amount.cast(AMOUNT_TYPE)
    return when(col("currency") == "EUR", amount * col("eur_usd")).otherwise(amount)


def sum_usd(amount: str | Column) -> Column:
    """Return the exact sum of USD amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(USD_TOTAL_TYPE)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or either operand is null."""
    operands = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(*(operand.cast("double") for operand in operands))
