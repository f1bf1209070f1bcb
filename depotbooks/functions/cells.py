"""Strict parsers for spreadsheet text. Each returns null for invalid input and never raises.

The functions take and return Spark SQL expression strings, so they can be nested, including inside SQL lambdas.
"""

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_NUMBER = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_DASHED_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` leaves tabs and non-breaking spaces."""
    # Fast path: skip the slow character-set search for the many cells that begin and end with printable ASCII.
    starts_ascii, ends_ascii = (
        f"substring(binary({text}), {pos}, 1) BETWEEN X'21' AND X'7E'"
        for pos in (1, -1)
    )
    return (
        f"if({starts_ascii} AND {ends_ascii}, {text}, btrim({text}, '{WHITE_SPACE}'))"
    )


def parse_date(text: str) -> str:
    """Parse the first ten characters as a valid date in YYYY-MM-DD or YYYYMMDD format."""
    date_str = f"substring({text}, 1, 10)"
    return f"""try_cast(
        CASE WHEN {date_str} RLIKE r'{_DASHED_DATE}' THEN {date_str}
             WHEN {date_str} RLIKE r'{_COMPACT_DATE}' THEN regexp_replace({date_str}, r'{_COMPACT_DATE}', '$1-$2-$3')
        END AS date)"""


def parse_double(text: str) -> str:
    """Parse a number with optional sign, decimal point and exponent. A plain cast would also accept 'nan' and '4d'."""
    return f"if({text} RLIKE r'{_DECIMAL_NUMBER}', try_cast({text} AS double), NULL)"


def parse_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a decimal, rounding half away from zero to ``scale`` places. Return null if it overflows ``precision``.

    The magnitude is checked first because an exact cast of '1e-999999999' would expand all of its digits.
    """
    magnitude = f"abs({parse_double(text)})"
    return f"""try_cast(
        CASE WHEN {magnitude} < 1e-{scale + 1} THEN '0' WHEN {magnitude} <= 1e{precision - scale} THEN {text} END
        AS decimal({precision},{scale}))"""


def is_whole_number(number: str) -> str:
    """Check whether a numeric string is a whole number. Inspect the digits so that tiny fractions are not lost."""
    digits = f"replace(regexp_extract({number}, '[0-9.]+', 0), '.')"
    exponent = f"coalesce(try_cast(regexp_extract({number}, '[eE](.+)') AS double), 0)"
    decimal_places = f"length(regexp_extract({number}, '[.]([0-9]*)'))"
    trailing_zeros = f"length({digits}) - length(trim(TRAILING '0' FROM {digits}))"
    return f"""CASE WHEN {number} RLIKE '^[+-]?[0-9]+([.]0*)?$' THEN true
                    WHEN {digits} RLIKE '^0+$' THEN true
                    ELSE {decimal_places} - {exponent} <= {trailing_zeros} END"""
