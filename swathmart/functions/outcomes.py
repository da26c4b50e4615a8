"""Core product outcomes, encoded as a bitmask that can be aggregated with `bit_or`.

A unit succeeds if the maximum lowercased status of each core product is `completed`. Aggregating
strings with `max` would force a sort-based aggregation. Four bits give the same result: one per
product, set if any status is `completed`, and one set if any status sorts after `completed`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swathmart.model import COMPLETED, CORE_PRODUCTS, status_column

_SUPERSEDED_BIT = 1 << len(CORE_PRODUCTS)
_ALL_COMPLETED_MASK = _SUPERSEDED_BIT - 1


def outcome_mask() -> Column:
    """Return the outcome bitmask for a row with one status column per core product."""
    bit_exprs = (
        f"CASE WHEN lower({status}) = '{COMPLETED}' THEN {1 << position}"
        f" WHEN lower({status}) > '{COMPLETED}' THEN {_SUPERSEDED_BIT} ELSE 0 END"
        for position, status in enumerate(map(status_column, CORE_PRODUCTS))
    )
    return F.expr(" | ".join(bit_exprs))


def succeeded(mask: Column) -> Column:
    """Return whether the bitmask aggregated over all of a unit's rows indicates success."""
    return mask == _ALL_COMPLETED_MASK
