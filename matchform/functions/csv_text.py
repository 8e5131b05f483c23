"""SQL expressions that split a CSV line into fields and parse them into typed values.

Spark's CSV reader binds columns by position and tolerates malformed lines. These expressions are for loads that
must follow each file's own header and report why a line was rejected.
"""

from matchform.functions.numbers import is_finite
from matchform.functions.sql import literal

# Strings treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Quantifiers are possessive to avoid backtracking and stack overflows on very long lines.
INTEGER = r"[+-]?+\d++"
NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'

FULL_TIME = "yyyy-MM-dd HH:mm:ss"

# Timestamp formats that a plain cast supports; casting is faster than parsing with a datetime pattern.
_TIMESTAMP_PATTERNS = {
    FULL_TIME: r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    None: r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?",
}


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def has_unclosed_quote(line: str) -> str:
    """Check whether the line contains an unterminated quoted field."""
    return f"""(contains({line}, '"') AND NOT {matches_pattern(line, f"{_FIELD}(?:,{_FIELD})*+")})"""


def split_fields(line: str) -> str:
    """The line's fields, without enclosing quotes and with doubled quotes made single. An unclosed quote ends them."""
    field_regex = literal(rf"\G({_FIELD}),")
    quoted_regex = literal(rf'\A"({_QUOTED_TEXT})"')
    return f"""
        CASE WHEN contains({line}, '"') THEN transform(
                 regexp_extract_all({line} || ',', {field_regex}),
                 raw -> if(startswith(raw, '"'), replace(regexp_replace(raw, {quoted_regex}, '$1'), '""', '"'), raw))
             ELSE split({line}, ',') END"""


def missing_to_null(text: str) -> str:
    """Replace any of the `MISSING_TOKENS` with null."""
    # An IN list per column would make the generated method too long for the JVM to compile.
    return f"if(array_contains({literal(MISSING_TOKENS)}, {text}), NULL, {text})"


def parse_finite_double(text: str) -> str:
    """Parse a string as a double, or null if it is not a finite decimal number."""
    number = f"try_cast({text} AS double)"
    return (
        f"if({matches_pattern(text, NUMBER)} AND {is_finite(number)}, {number}, NULL)"
    )


def parse_bigint(text: str) -> str:
    """Parse a string as a bigint, or null if invalid. Values like `2.0` are accepted; long IDs keep full precision."""
    number = f"try_cast({text} AS decimal(38, 18))"
    return f"""
        CASE WHEN {matches_pattern(text, INTEGER)} THEN try_cast({text} AS bigint)
             WHEN {matches_pattern(text, NUMBER)} AND {number} = floor({number}) THEN try_cast({number} AS bigint) END"""


def parse_timestamp(text: str, pattern: str | None = FULL_TIME) -> str:
    """Parse a string as a `timestamp_ntz`, or null if invalid.

    If `pattern` is None, accept a date with an optional time after a space or `T`.
    """
    if pattern in _TIMESTAMP_PATTERNS:
        return f"if({matches_pattern(text, _TIMESTAMP_PATTERNS[pattern])}, try_cast({text} AS timestamp_ntz), NULL)"
    arguments = f"{text}, {literal(pattern)}"
    return f"if(try_to_timestamp({arguments}) IS NULL, NULL, to_timestamp_ntz({arguments}))"
