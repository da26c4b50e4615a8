"""Find keys shared by multiple owners by shuffling their occurrences through an `Exchange`.

An occurrence is one row of an int64 matrix: an `OWNER` id, a caller-defined `PLACE`, a `LEAD` (the
owner id minus the smallest one known to have the same key), and one or two `KEY` columns.

To avoid skew from hot keys, each block sends only the occurrences of a key's minimum and maximum
owners to that key's bucket. The rest are already known to be shared and are partitioned by owner.
"""

import numpy as np
import pyarrow as pa

from swathmart.llm.arrays import run_starts
from swathmart.llm.exchange import Exchange

OWNER, PLACE, LEAD, KEY = range(4)


def build_occurrences(
    owners: np.ndarray, positions: np.ndarray, *keys: np.ndarray
) -> np.ndarray:
    """Build the occurrence matrix with `LEAD` initialized to zero."""
    return np.vstack(
        [owners, positions, np.zeros_like(owners), *(k.view(np.int64) for k in keys)]
    ).T


def partition_by_key(occurrences: np.ndarray, exchange: Exchange) -> pa.RecordBatch:
    """Partition a block's occurrences into packs, so `filter_shared_keys` can run per bucket."""
    max_owners = _compare_owners(occurrences)
    owners = occurrences[:, OWNER]
    is_resolved = (occurrences[:, LEAD] != 0) & (owners != max_owners)
    return exchange.send(
        occurrences, np.where(is_resolved, owners, occurrences[:, KEY])
    )


def filter_shared_keys(occurrences: np.ndarray) -> np.ndarray:
    """Return a bucket's occurrences of multi-owner keys. `LEAD` is 0 only for the minimum owner."""
    max_owners = _compare_owners(occurrences)
    return occurrences[
        (occurrences[:, LEAD] != 0) | (occurrences[:, OWNER] != max_owners)
    ]


def _compare_owners(occurrences: np.ndarray) -> np.ndarray:
    """Update `LEAD` in place and return the maximum owner for each occurrence's key."""
    order, starts = _group_by_key(occurrences[:, KEY:].T)
    group_ids = np.empty_like(order)
    group_ids[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    owners = occurrences[:, OWNER]
    min_owners = np.minimum.reduceat((owners - occurrences[:, LEAD])[order], starts)
    occurrences[:, LEAD] = owners - min_owners[group_ids]
    return np.maximum.reduceat(owners[order], starts)[group_ids]


def _group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal keys, and the start offset of each group."""
    order = np.argsort(keys[0])
    sorted_keys = keys.take(order, axis=1)
    starts = run_starts(*sorted_keys)
    # Sorting by the first column is much faster, and suffices unless distinct keys collide on it.
    if len(keys) > 1 and len(starts) > len(run_starts(sorted_keys[0])):
        order = np.lexsort(keys)
        starts = run_starts(*keys.take(order, axis=1))
    return order, starts
