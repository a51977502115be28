"""Integer proration. Uses exact arithmetic, so floating-point error cannot affect rounding ties."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, pmod, when


def prorate_floor(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Return ``floor(amount * weight / total_weight)``, or null if ``total_weight`` is zero."""
    return _prorate_divmod(amount, weight, total_weight)[0]


def prorate_half_even(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Round ``amount * weight / total_weight`` to the nearest integer, with ties to even."""
    quotient, remainder = _prorate_divmod(amount, weight, total_weight)
    excess = remainder * 2 - total_weight
    should_round_up = (excess > 0) | ((excess == 0) & (quotient % 2 != 0))
    return quotient + should_round_up.cast("bigint")


def _prorate_divmod(
    amount: Column, weight: Column, total_weight: Column
) -> tuple[Column, Column]:
    product = amount.cast("decimal(18,0)") * weight.cast("decimal(19,0)")
    divisor = when(total_weight != 0, total_weight.cast("decimal(19,0)"))
    remainder = pmod(product, divisor)
    return call_function("div", product - remainder, divisor), remainder
