"""Order-independent monetary sums and rounding for reports.

Floating-point sums vary with partitioning, enough to move a customer across a quintile boundary.
To avoid this, each amount is rounded to six decimals and split into whole units and micros
(millionths). Both parts sum exactly using primitive types, which is much faster than
high-precision decimals. The pair is a *subtotal*, which can be stored and merged losslessly.

Whole units are stored as a double and are exact up to 9e15. Larger amounts lose precision
instead of failing the job with an overflow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from tillmark.schemas import BIGINT, DOUBLE, struct

SUBTOTAL_TYPE = struct(whole=DOUBLE, micros=BIGINT)


def _whole_units_sql(amount: str) -> str:
    return f"rint({amount})"


def _micros_sql(amount: str) -> str:
    remainder_sql = f"abs({amount}) * 1e6 - abs({_whole_units_sql(amount)}) * 1e6"
    return f"bigint(signum({amount}) * floor({remainder_sql} + 0.5D))"


def _make_subtotal(whole_units: str, micros: str) -> Column:
    return expr(f"named_struct('whole', {whole_units}, 'micros', {micros})")


def _to_nearest_double(whole_units: str, micros: str) -> Column:
    decimal_sql = f"try_cast({whole_units} AS DECIMAL(24, 0)) + {micros} * 0.000001BD"
    return expr(f"coalesce(double({decimal_sql}), {whole_units})")


def to_subtotal(amount: str) -> Column:
    """Convert an amount to a subtotal struct."""
    return _make_subtotal(_whole_units_sql(amount), _micros_sql(amount))


def sum_to_subtotal(amount: str) -> Column:
    """Aggregate amounts into a subtotal."""
    return _make_subtotal(
        f"sum({_whole_units_sql(amount)})", f"sum({_micros_sql(amount)})"
    )


def merge_subtotals(subtotal: str) -> Column:
    """Aggregate subtotals into a single subtotal."""
    return _make_subtotal(f"sum({subtotal}.whole)", f"sum({subtotal}.micros)")


def subtotal_to_double(subtotal: str) -> Column:
    """Convert a subtotal to the nearest double."""
    return _to_nearest_double(f"{subtotal}.whole", f"{subtotal}.micros")


def merge_subtotals_to_double(subtotal: str) -> Column:
    """Sum subtotals and convert the result to the nearest double."""
    return _to_nearest_double(f"sum({subtotal}.whole)", f"sum({subtotal}.micros)")


def exact_sum(amount: str) -> Column:
    """Sum amounts exactly (10.1 + 20.2 is 30.3 in any order), returning null for empty input."""
    return _to_nearest_double(
        f"sum({_whole_units_sql(amount)})", f"sum({_micros_sql(amount)})"
    )


def exact_sum_if(condition: str, amount: str) -> Column:
    """Return the exact sum of amounts matching `condition`, or 0 if none match."""
    return coalesce(exact_sum(f"if({condition}, {amount}, NULL)"), lit(0.0))


def round_half_away_from_zero(value: str, decimals: int = 2) -> Column:
    """Round to `decimals` places by scaling, rounding half away from zero and scaling back.

    Spark's `round` uses the decimal string representation instead, so it rounds 1.005 to 1.01
    even though the underlying double is below the midpoint.
    """
    scale = f"1e{decimals}"
    return expr(f"round(({value}) * {scale}) / {scale}")


def percent(numerator: str, denominator: str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is zero."""
    return expr(f"try_divide(100D * ({numerator}), {denominator})")
