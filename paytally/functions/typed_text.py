"""Strict parsing of CSV fields into typed values.

Spark's casts are lenient: they trim whitespace and accept ``1d``, ``Infinity`` or a bare year. Ingestion
must detect malformed values, so each cast is guarded by a regex for the accepted format.
The functions return SQL strings, because a table needs one such expression per column.
"""

# The null markers that pandas recognises, and that exporting systems therefore use.
NULL_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DIGITS = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION = r"(?:\.[0-9]{1,6})?"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def unless_null_spelling(text: str) -> str:
    """Convert the markers in ``NULL_VALUES`` to null and leave other text unchanged."""
    null_literals = ", ".join(f"'{marker}'" for marker in NULL_VALUES)
    max_length = max(map(len, NULL_VALUES))
    return f"if(octet_length({text}) <= {max_length} AND {text} IN ({null_literals}), NULL, {text})"


def parse_plain_integer(text: str) -> str:
    """Parse optionally signed digits as a 64-bit integer. Invalid or out-of-range input yields null."""
    return f"if({_matches_pattern(text, _DIGITS)}, try_cast({text} AS BIGINT), NULL)"


def _parse_double(text: str) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    # Overflow requires an exponent or hundreds of digits, so most values are parsed only once.
    cannot_overflow = f"octet_length({text}) < 300 AND NOT contains({text}, 'e') AND NOT contains({text}, 'E')"
    return f"if({_matches_pattern(text, _NUMBER)} AND ({cannot_overflow} OR abs({value}) < double('inf')), {value}, NULL)"


def _parse_bigint(text: str) -> str:
    mantissa = f"regexp_extract({text}, '[0-9.]+', 0)"
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.*)', 1) AS DOUBLE), 0)"
    last_nonzero_pos = f"length(trim(TRAILING '0' FROM replace({mantissa}, '.', '')))"
    decimal_point_pos = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    return f"""CASE
        WHEN {_matches_pattern(text, _DIGITS)} THEN try_cast({text} AS BIGINT)
        WHEN NOT {_matches_pattern(text, _NUMBER)} THEN NULL
        WHEN {last_nonzero_pos} = 0 THEN 0
        WHEN {last_nonzero_pos} <= {decimal_point_pos} THEN try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT)
    END"""


def _parse_timestamp(text: str, allow_fractional_seconds: bool) -> str:
    pattern = f"{_DATE}(?:{_TIME}{_FRACTION if allow_fractional_seconds else ''})?"
    return f"if({_matches_pattern(text, pattern)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse(text: str, type_name: str, allow_fractional_seconds: bool = False) -> str:
    """Build a SQL expression that parses ``text`` as the given type, yielding null for invalid input.

    A ``double`` is a finite decimal number with an optional exponent. A ``bigint`` is such a number
    with an integer value, like ``01037`` or ``225.0``. A ``timestamp_ntz`` is a valid timestamp formatted
    as ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``; ``allow_fractional_seconds`` accepts up to microsecond precision.
    """
    match type_name:
        case "string":
            return text
        case "bigint":
            return _parse_bigint(text)
        case "double":
            return _parse_double(text)
        case "timestamp_ntz":
            return _parse_timestamp(text, allow_fractional_seconds)
    raise ValueError(f"Text cannot be parsed as {type_name}")
