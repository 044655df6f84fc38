"""Strict parsers for export fields. Each takes the name of a string column and returns null for
invalid values.

Spark's casts accept values that are invalid in an export ('NaN', '1.5d', a bare date), so a regex
validates the format and the cast validates the range.
"""

from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A *([+-]?\d+)(?:\.0+)? *\z"
_DECIMAL = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_LOCAL_DATETIME = r"\A *(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-]\d\d(?::\d\d)?)"
_BAD_ESCAPE = r"\\u(?![0-9a-fA-F]{4})"

_STANDARD_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# JSON token patterns. Possessive quantifiers make Java match iteratively instead of recursively.
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_LITERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null"
_JSON_SPACE = r"[ \t\r\n]++"
_JSON_TOKENS = rf"\A(?:{_JSON_STRING}|{_JSON_LITERAL}|{_JSON_SPACE}|[\[\]{{}}:,])*+\z"
# Applied in order to reduce tokens to symbols: v (value), < (object start), ; (next member).
_JSON_TOKEN_REPLACEMENTS = (
    (_JSON_STRING, "s"),
    (_JSON_LITERAL, "v"),
    (_JSON_SPACE, ""),
    (r"\{s:", "<"),
    (",s:", ";"),
    (r"s|\{\}|\[\]", "v"),
)
_JSON_TOKEN_ORDER = r"\A[\[<]*+v(?:[\]}]*+[,;][\[<]*+v)*+[\]}]*+\z"


def parse_integer(col_name: str, sql_type: str = "bigint") -> Column:
    """Parse an integer with optional sign and all-zero fraction, exact across the type's range."""
    return F.expr(
        f"try_cast(regexp_extract({col_name}, r'{_INTEGER}', 1) AS {sql_type})"
    )


def parse_double(col_name: str) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    cast_sql = f"try_cast({col_name} AS double)"
    return F.expr(
        f"if({col_name} RLIKE r'{_DECIMAL}' AND abs({cast_sql}) < double('Infinity'), {cast_sql}, NULL)"
    )


def parse_timestamp(col_name: str, source_tz: str = "UTC") -> Column:
    """Parse an ISO 8601 timestamp (up to microseconds), using ``source_tz`` if it has no offset."""
    return F.expr(rf"""
        try_cast(CASE
            WHEN {col_name} RLIKE r'{_LOCAL_DATETIME}{_OFFSET} *\z' THEN trim({col_name})
            WHEN {col_name} RLIKE r'{_LOCAL_DATETIME} *\z' THEN trim({col_name}) || ' {ZoneInfo(source_tz).key}'
        END AS timestamp_ltz)
    """)


def validate_text(col_name: str, max_length: int) -> Column:
    """Return the string unchanged if it has between 1 and ``max_length`` code points."""
    return F.expr(
        f"if(length({col_name}) BETWEEN 1 AND {max_length}, {col_name}, NULL)"
    )


def validate_json(col_name: str) -> Column:
    """Return the string unchanged if it is exactly one standard JSON value. Allows duplicate keys.

    Spark's parsers ignore trailing content after the first value, so the string is parsed both as
    an object member and as an array element: only a single value is valid in both positions. The
    parsers also reject very deep or long values, so rejected strings fall back to a grammar check.
    """

    def build_parse_check(prefix: str, suffix: str) -> str:
        document = (
            f"""concat('{{"value":{prefix}', {col_name}, '{suffix},"closed":true}}')"""
        )
        return f"from_json({document}, 'closed boolean', {_STANDARD_JSON}).closed"

    # The parser wrongly accepts some non-ASCII letters as hex digits in Unicode escapes.
    has_bad_escape = rf"contains({col_name}, r'\u') AND replace({col_name}, r'\\') RLIKE r'{_BAD_ESCAPE}'"
    is_parseable = f"{build_parse_check('', '')} AND {build_parse_check('[', ']')}"
    passes_parser = F.expr(f"{is_parseable} AND NOT ({has_bad_escape})")
    return F.when(
        passes_parser | _follows_json_grammar(F.col(col_name)), F.col(col_name)
    )


def _follows_json_grammar(text: Column) -> Column:
    """Check that ``text`` is one JSON value of any depth or size. Validates tokens, token order and
    bracket balance, treating each separator as closing and reopening its container."""
    symbols = text
    for pattern, symbol in _JSON_TOKEN_REPLACEMENTS:
        symbols = F.regexp_replace(symbols, pattern, symbol)
    brackets = F.regexp_replace(F.regexp_replace(symbols, ",", "]["), ";", "}<")

    def update_bracket_stack(stack: Column, symbol: Column) -> Column:
        return (
            F.when(symbol == "v", stack)
            .when(symbol == "[", F.concat(F.lit(b"]"), stack))
            .when(symbol == "<", F.concat(F.lit(b"}"), stack))
            .when(
                stack.substr(1, 1) == symbol.cast("binary"), F.substr(stack, F.lit(2))
            )
        )

    final_stack = F.aggregate(F.split(brackets, ""), F.lit(b""), update_bracket_stack)
    return (
        text.rlike(_JSON_TOKENS)
        & symbols.rlike(_JSON_TOKEN_ORDER)
        & (F.length(final_stack) == 0)
    )
