"""String helpers for identifiers, statuses and other text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def observation_id(refobs_id: str = "refobs_id") -> Column:
    """Derive the observation-to-scene join key by removing every `oid_` from the catalogue id."""
    return F.expr(f"replace({refobs_id}, 'oid_', '') AS observation_id")


def has_status(status: str, expected: str) -> Column:
    """Return whether the lowercased status equals `expected`. Whitespace is not trimmed."""
    return F.lower(status) == expected


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace from `text`."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def cast_if_matches(text: str, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type`. Return null unless it fully matches `pattern` and can be cast.

    A plain cast is lenient: it trims whitespace, truncates values and fills in missing parts.
    """
    return F.expr(
        rf"IF({text} RLIKE r'\A(?:{pattern})\z', try_cast({text} AS {data_type}), NULL)"
    )


def parse_integer(text: str, integer_type: str) -> Column:
    """Parse optionally signed ASCII digits as `integer_type`; null if malformed or out of range."""
    return cast_if_matches(text, "[+-]?[0-9]+", integer_type)


def normalize_error_message(message: str) -> Column:
    """Lowercase an error message, replace numbers with `#` and collapse whitespace."""
    without_numbers = F.regexp_replace(F.lower(message), "[0-9]+", "#")
    return F.trim(F.regexp_replace(without_numbers, r"\s{2,}|[\s&&[^ ]]", " "))
