"""External-memory sorting, ranking and index lookups, backed by priority queues that spill to disk."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

from gridprep.llm.spilling_queue import SpillingQueue

QueueFactory = Callable[[], SpillingQueue]


def external_sort(
    items: Iterable[tuple], queue_factory: QueueFactory
) -> Iterator[tuple]:
    """Return the items in ascending order. The input is fully consumed before this returns."""
    queue = queue_factory()
    for item in items:
        queue.push(item)
    return queue.drain()


def dense_ranks(
    keys: Iterable, queue_factory: QueueFactory
) -> tuple[Iterator[int], bool]:
    """Return the zero-based dense rank of each key in input order, and whether there are any ties."""
    ranks = queue_factory()
    rank = -1
    previous_key = None
    has_ties = False
    for key, index in external_sort(zip(keys, itertools.count()), queue_factory):
        if key == previous_key:
            has_ties = True
        else:
            rank, previous_key = rank + 1, key
        ranks.push((index, rank))
    return map(itemgetter(1), ranks.drain()), has_ties


def fetch_rows(
    requests: Iterable[tuple[int, ...]],
    table: SpillingQueue,
    queue_factory: QueueFactory,
) -> Iterator[list]:
    """For each tuple of keys, return the rows of ``table`` whose first field matches them. This drains ``table``.

    A sort-merge join replaces random access: sort the lookups, scan the table once, then restore request order.
    """
    lookups = (
        (key, request_id, slot)
        for request_id, keys in enumerate(requests)
        for slot, key in enumerate(keys)
    )
    sorted_lookups = external_sort(lookups, queue_factory)
    matches = queue_factory()
    lookup = next(sorted_lookups, None)
    for row in table.drain():
        while lookup and lookup[0] == row[0]:
            matches.push((lookup[1], lookup[2], row))
            lookup = next(sorted_lookups, None)
    return (
        [row for _, _, row in group]
        for _, group in itertools.groupby(matches.drain(), itemgetter(0))
    )
