"""Arithmetic on prices and quantities.

Amounts are stored as doubles but interpreted by their decimal string representation. Rounding and
truncation follow decimal semantics, with ties rounded away from zero (HALF_UP). Plain
floating-point arithmetic gets about half of those ties wrong.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    floor,
    format_string,
    get,
    greatest,
    lit,
    lpad,
    overlay,
    replace,
    rint,
    rpad,
    split,
    stddev_samp,
    substring_index,
    try_sum,
    when,
    zeroifnull,
)

BILLION = 10**9

# `exact_product` has this many digits on either side of the decimal point.
PRODUCT_DIGITS = 24

# Holds amounts below 1e18 at scale 16, so one cent equals `_FRACTION_UNITS_PER_CENT` units.
_DECIMAL = "decimal(34, 16)"
_FRACTION_UNITS_PER_CENT = 10**14


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, avoiding the precision loss of `/`, which uses doubles."""
    return call_function("div", dividend, lit(divisor))


def exact_sum(col_name: str) -> Column:
    """Sum positive amounts as a decimal with scale 18; return null if the sum is 2**63 or more.

    Integer and fractional parts are summed separately as primitive types, which is much faster
    than summing decimals. Only amounts with more than 15 digits are cast to decimal individually.
    """
    amount = col(col_name)
    integer_part = amount - amount % 1
    billionths = rint(amount * BILLION)
    scales_exactly = (amount < 1e6) & (billionths / BILLION == amount)
    fraction = (
        when(scales_exactly, billionths.cast("long") % BILLION * BILLION)
        .when(amount == integer_part, 0)
        .otherwise((amount.try_cast("decimal(38, 18)") % 1 * BILLION**2).cast("long"))
    )
    terms = (
        F.sum(integer_part).try_cast("long"),
        F.sum(integer_divide(fraction, BILLION)).cast("decimal(19, 0)")
        * lit(Decimal("1e-9")),
        F.sum(fraction % BILLION).cast("decimal(19, 0)") * lit(Decimal("1e-18")),
    )
    # Reserve one digit of precision so that Spark does not reduce the scale when adding.
    integer_sum, fraction_high, fraction_low = (
        term.cast("decimal(37, 18)") for term in terms
    )
    return integer_sum + (fraction_high + fraction_low).cast("decimal(37, 18)")


def rounded_total(col_name: str, exact_sum_col: str, scale: int) -> Column:
    """Total a column from its `exact_sum` subtotals, rounding once with HALF_UP.

    Totals of 2**53 or more are not rounded, as doubles that large have no fractional part.
    """
    exact_total = F.round(try_sum(exact_sum_col), scale).cast("double")
    return when(F.sum(col_name) < 2**53, exact_total).otherwise(F.sum(col_name))


def split_cents(price: Column) -> dict[str, Column]:
    """Split a price into two integers that sum exactly: whole `cents` and a `fraction` of a cent.

    Only prices with fractional cents, which are rare, incur a cast to decimal.
    """
    rounded_cents = rint(price * 100)
    whole_cents = when((rounded_cents / 100 == price) | (price >= 1e14), rounded_cents)
    exact_cents = price.try_cast(_DECIMAL) * 100
    return {
        "cents": coalesce(whole_cents, floor(exact_cents).cast("double")),
        "fraction": when(
            whole_cents.isNull(),
            (exact_cents % 1 * _FRACTION_UNITS_PER_CENT).cast("long"),
        ).otherwise(0),
    }


def rounded_mean(cents: Column, fraction: Column, count: Column) -> Column:
    """Compute the mean of `count` prices, rounded to cents, from their summed `split_cents`."""
    numerator = (
        2 * cents + integer_divide(2 * fraction, _FRACTION_UNITS_PER_CENT) + count
    )
    divisor = 2 * count
    return (numerator - numerator % divisor) / divisor / 100


def rounded_return_pct(first: Column, last: Column) -> Column:
    """Compute the percent change from `first` to `last`, rounded to four decimal places."""
    start = first.try_cast(_DECIMAL)
    end = last.try_cast(_DECIMAL)
    fits_decimal = (
        (start.cast("double") == first)
        & (end.cast("double") == last)
        & (last / first < 1e20)
    )
    exact_pct = F.round((end - start).cast("decimal(38, 16)") / start, 6) * 100
    return when(fits_decimal, exact_pct.cast("double")).otherwise(
        F.round((last - first) / first * 100, 4)
    )


def exact_product(price: Column, quantity: Column) -> dict[str, Column]:
    """Multiply any two positive amounts, returning the `whole` and `fraction` parts as decimals.

    The fraction has scale `PRODUCT_DIGITS`. For products with more integer digits than that, the
    integer part is capped at `10**PRODUCT_DIGITS`.
    """
    fast_product = _to_decimal_scale_8(price) * _to_decimal_scale_8(quantity)
    (left, left_exponent), (right, right_exponent) = _split_significand_exponent(
        price
    ), _split_significand_exponent(quantity)
    digits = (left * right).cast("string")
    length = F.length(digits) + left_exponent + right_exponent + PRODUCT_DIGITS
    padded = lpad(rpad(digits, greatest(length, lit(0)), "0"), 2 * PRODUCT_DIGITS, "0")
    overflows = length > 2 * PRODUCT_DIGITS
    integer_part = when(overflows, str(10**PRODUCT_DIGITS)).otherwise(
        padded.substr(1, PRODUCT_DIGITS)
    )
    fraction = concat(lit("0."), padded.substr(PRODUCT_DIGITS + 1, PRODUCT_DIGITS))

    def coalesce_as(dtype: str, *columns: Column) -> Column:
        return coalesce(*(column.cast(dtype) for column in columns))

    return {
        "whole": coalesce_as("decimal(38, 0)", floor(fast_product), integer_part),
        "fraction": coalesce_as(
            f"decimal(38, {PRODUCT_DIGITS})", fast_product % 1, fraction
        ),
    }


def format_fixed_point(amount: Column, scale: int) -> Column:
    """Format an amount in fixed-point notation with exactly `scale` (at most six) decimals."""
    return coalesce(
        amount.try_cast(f"decimal(38, {scale})").cast("string"),
        format_string(f"%.{scale}f", amount),
    )


def truncate_significant_digits(amount: Column, digits: int) -> Column:
    """Truncate a positive amount to `digits` significant decimal digits."""
    scientific = format_string("%.17e", amount)
    return overlay(scientific, lit("0"), digits + 2, 18 - digits).cast("double")


def has_multiple_values(col_name: str) -> Column:
    """Check whether a group has at least two distinct values."""
    return F.min(col_name) < F.max(col_name)


def sample_stddev(col_name: str) -> Column:
    """Compute the sample standard deviation: null for one value, exactly zero for equal values."""
    return when(has_multiple_values(col_name), stddev_samp(col_name)).when(
        F.count(col_name) > 1, 0.0
    )


def _split_significand_exponent(amount: Column) -> tuple[Column, Column]:
    """Split an amount's string representation into an integer significand and base-10 exponent."""
    mantissa = substring_index(amount.cast("string"), "E", 1)
    exponent = zeroifnull(get(split(amount.cast("string"), "E"), 1).cast("int"))
    scale = F.length(substring_index(mantissa, ".", -1))
    return replace(mantissa, lit(".")).try_cast("decimal(19, 0)"), exponent - scale


def _to_decimal_scale_8(amount: Column) -> Column:
    """Convert an amount to decimal(18, 8), or return null if it does not fit exactly.

    Casting a double goes through a string, so it is only used for amounts too large to scale
    exactly.
    """
    unscaled = rint(amount * 1e8)
    cast_amount = amount.try_cast("decimal(18, 8)")
    scaled = (unscaled.cast("long") * lit(Decimal("1e-8"))).cast("decimal(18, 8)")
    return when((amount < 1e7) & (unscaled / 1e8 == amount), scaled).when(
        cast_amount == amount, cast_amount
    )
