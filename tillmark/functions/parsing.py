"""Parse numbers and dates from spreadsheet text. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# ASCII decimal string with optional sign, fraction, exponent and surrounding whitespace.
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"

# The spreadsheet date epoch, and the serial numbers of 0001-01-01 and 10000-01-01.
_SERIAL_EPOCH = "1899-12-30"
_FIRST_SERIAL = -693_593
_END_SERIAL = 2_958_466
_MICROS_PER_DAY = 86_400_000_000


def _is_plain_number_sql(text: str) -> str:
    """Build a fast-path SQL predicate that lets most values skip the regex.

    Spark's casts also accept 'NaN', '5d', '0x1p3' and surrounding control characters. None of those
    passes this check on the leading and trailing characters, so the cast alone can validate any
    string that does.
    """
    return f"""(
        ({text} >= '1' AND {text} < ':' OR startswith({text}, '0.'))
        AND contains('0123456789', substring({text}, -1))
    )"""


def _parse_number_sql(text: str) -> str:
    # Modulo infinity preserves finite values and turns an overflow like 1e999 into NaN.
    finite_sql = f"nanvl(try_cast({text} AS DOUBLE) % double('inf'), NULL)"
    return f"if({_is_plain_number_sql(text)} OR {text} RLIKE r'{_DECIMAL_PATTERN}', {finite_sql}, NULL)"


def to_number(text: str) -> Column:
    """Parse a decimal string such as '2.55', ' .85' or '1e1' as a finite double."""
    return expr(_parse_number_sql(text))


def to_integer(text: str) -> Column:
    """Parse an integer, rounding half away from zero ('6.5' is 7); null on 32-bit overflow."""
    return expr(f"""coalesce(
        if({_is_plain_number_sql(text)} AND NOT contains({text}, '.'), try_cast({text} AS INT), NULL),
        try_cast(round({_parse_number_sql(text)}) AS INT)
    )""")


def serial_to_timestamp(serial: str) -> Column:
    """Convert a spreadsheet serial date to a timestamp; null outside years 1 to 9999.

    The day and the time of day are scaled separately, because multiplying the full serial number
    would lose microsecond precision.
    """
    day = f"floor({serial})"
    micros = f"{day} * {_MICROS_PER_DAY} + floor(({serial} - {day}) * {_MICROS_PER_DAY} + 0.5D)"
    return expr(f"""if(
        {serial} >= {_FIRST_SERIAL} AND {serial} < {_END_SERIAL},
        TIMESTAMP_NTZ '{_SERIAL_EPOCH}' + ({micros}) * INTERVAL '0.000001' SECOND,
        NULL
    )""")
