"""The dashboard's eight search filters.

Each filter parses user input into a value and compares a fact column against it. A single search
is parsed in Python, and its values become literals that allow predicate pushdown. A table of
logged searches is parsed with column expressions that follow the same rules. User input is always
treated as data and never interpolated into a SQL statement.
"""

import re
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from operator import eq, ge, le
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions.text import WHITE_SPACE, cast_if_matches, parse_integer, strip
from swathmart.functions.times import DATE_PATTERN, MINUTE_PATTERN
from swathmart.model import END, START
from swathmart.operators.fact import Fact

Filters = Mapping[str, str | None]

SESSION_PREFIX = "ssid_"

_START_PATTERN = f"{DATE_PATTERN}({MINUTE_PATTERN}(:[0-5][0-9])?)?"

# Spark's LIKE only allows a backslash before a wildcard or another backslash (capture group 2).
_ESCAPE_PATTERN = r"\\([^%_\\])|(\\[%_\\])"


class InvalidSearch(ValueError):
    """Raised when a filter's input cannot be parsed as the expected type."""


class Filter(NamedTuple):
    """A search filter's fact column, input parsers and predicate.

    On invalid input, `read` raises `ValueError` and the `parse` expression evaluates to null.
    """

    column: str
    read: Callable[[str], Any]
    parse: Callable[[str], Column]
    test: Callable[[Column, Column], Column]
    trimmed: bool = True


def _parse_start_bound(text: str) -> Column:
    return cast_if_matches(text, _START_PATTERN, "timestamp_ntz")


def _parse_end_bound(text: str) -> Column:
    # The end time is stored as a string, so a date-only bound excludes that day: `2025-01-31` sorts
    # before `2025-01-31 00:00:00`.
    return F.translate(text, "T", " ")


def _ends_in_lone_backslash(text: str) -> str:
    return rf"regexp_replace({text}, r'(?s)\\.', '') RLIKE r'\\\z'"


def _parse_like_pattern(text: str) -> Column:
    """Convert user input to a LIKE pattern.

    `*` and `%` match any sequence, `_` matches one character, and a backslash escapes the next one.
    """
    pattern_sql = (
        f"regexp_replace(replace({text}, '*', '%'), r'{_ESCAPE_PATTERN}', '$1$2')"
    )
    return F.expr(f"IF({_ends_in_lone_backslash(text)}, NULL, {pattern_sql})")


def _parse_session_pattern(text: str) -> Column:
    """Build a lowercase LIKE pattern, adding the session prefix if missing. Accepts any input."""
    prefix = (
        f"IF(startswith(lower({text}), '{SESSION_PREFIX}'), '', '{SESSION_PREFIX}')"
    )
    trailing_escape = f"IF({_ends_in_lone_backslash(text)}, right({text}, 1), '')"
    return _parse_like_pattern(f"concat({prefix}, lower({text}), {trailing_escape})")


def _read_start(text: str) -> datetime:
    if not re.fullmatch(_START_PATTERN, text):
        raise ValueError(text)
    return datetime.fromisoformat(text)


def _read_cycle(text: str) -> int:
    if not (re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31):
        raise ValueError(text)
    return int(text)


def _lone_backslash(text: str) -> str:
    return "\\" * ((len(text) - len(text.rstrip("\\"))) % 2)


def _read_like_pattern(text: str) -> str:
    if _lone_backslash(text):
        raise ValueError(text)
    return re.sub(_ESCAPE_PATTERN, r"\1\2", text.replace("*", "%"))


def _read_session_pattern(text: str) -> str:
    prefixed = SESSION_PREFIX + text.lower().removeprefix(SESSION_PREFIX)
    return _read_like_pattern(prefixed + _lone_backslash(text))


OBSERVATION_FILTERS = {
    "cmd_start": Filter(START, _read_start, _parse_start_bound, ge, trimmed=False),
    "cmd_end": Filter(
        END, lambda text: text.replace("T", " "), _parse_end_bound, le, trimmed=False
    ),
    "rc_id": Filter("ssar_config_id", str, F.col, eq),
    "l0_status": Filter(
        "l0_status", str.lower, F.lower, lambda column, value: F.lower(column) == value
    ),
    "ob_id": Filter("observation_id", _read_like_pattern, _parse_like_pattern, F.like),
    "session_id": Filter(
        "sess_id", _read_session_pattern, _parse_session_pattern, F.like
    ),
}
SCENE_FILTERS = {
    "cycle_no": Filter(
        "cycle_no", _read_cycle, partial(parse_integer, integer_type="int"), eq
    ),
    "wo_id": Filter(
        "masterwork_order_id", _read_like_pattern, _parse_like_pattern, F.like
    ),
}
FILTERS = OBSERVATION_FILTERS | SCENE_FILTERS

_FILTER_ALIASES = {"cycle": "cycle_no"}


def with_parsed_search(requests: DataFrame) -> DataFrame:
    """Parse the columns named after filters into a `search` struct.

    Unset filters become null fields. `invalid` lists the filters whose input failed to parse.
    """
    filter_names = [name for name in FILTERS if name in requests.columns]
    input_exprs = {name: F.expr(f"nullif({name}, '')") for name in filter_names}
    input_exprs |= {
        name: strip(input_exprs[name]) for name in filter_names if FILTERS[name].trimmed
    }
    struct_args = (
        arg for name in filter_names for arg in (F.lit(name), FILTERS[name].parse(name))
    )
    invalid_exprs = (
        f"IF({name} IS NOT NULL AND search.{name} IS NULL, '{name}', NULL)"
        for name in filter_names
    )
    return (
        requests.withColumns(input_exprs)
        .withColumn("search", F.named_struct(*struct_args))
        .withColumn("invalid", F.expr(f"concat_ws(', ', {', '.join(invalid_exprs)})"))
        .drop(*filter_names)
    )


def parse_search(filters: Filters | None) -> dict[str, Any]:
    """Return the parsed value of each filter that is set.

    Names are matched case-insensitively against `FILTERS`. Empty and unknown filters are ignored,
    so all of a request's query parameters can be passed. Raises `InvalidSearch` on invalid input.
    """
    search, invalid_names = {}, []
    for key, text in (filters or {}).items():
        name = _FILTER_ALIASES.get(key.lower(), key.lower())
        if name in FILTERS and text not in (None, ""):
            strip_chars = WHITE_SPACE if FILTERS[name].trimmed else ""
            try:
                search[name] = FILTERS[name].read(str(text).strip(strip_chars))
            except ValueError:
                invalid_names.append(name)
    if invalid_names:
        raise InvalidSearch(f"invalid value for {', '.join(invalid_names)}")
    return search


def apply_search(fact: Fact, filters: Filters | None) -> Fact:
    """Parse `filters` with `parse_search` and apply them to the fact table."""
    return apply_parsed_search(fact, parse_search(filters))


def apply_parsed_search(fact: Fact, search: Mapping[str, Any]) -> Fact:
    """Filter the fact table to the rows matching every filter in a parsed search."""
    for name, value in search.items():
        if name == "cmd_start":
            fact = fact.starting(since=value)
        else:
            fact = fact.where(
                FILTERS[name].column, partial(_filter_predicate, name, value)
            )
    return fact


def filter_sessions(links: DataFrame, session_pattern: str | None) -> DataFrame:
    """Return rows whose `sess_id` matches the session pattern, or all rows if the pattern is empty."""
    for name, value in parse_search({"session_id": session_pattern}).items():
        links = links.where(_filter_predicate(name, value, F.col("sess_id")))
    return links


def _filter_predicate(name: str, value: Any, column: Column) -> Column:
    return FILTERS[name].test(column, F.lit(value))
