"""Build suffix and longest common prefix (LCP) arrays by induced sorting in external memory.

A suffix is *S-type* if it is smaller than the next suffix and *L-type* otherwise. An *LMS* (leftmost
S-type) suffix is an S-type suffix not preceded by another. LMS suffixes are sorted recursively. Their order
induces that of the L-type suffixes, which induces that of the S-type ones (Nong, Zhang and Chan, 2009).

As in Bingmann, Fischer and Osipov (2013), priority queues that spill to disk replace the buckets.
The text is read once, with no random access: each queued suffix carries the symbols it will induce
and the state needed to compute its LCP. Only the queues grow with the size of the text.
"""

import bisect
import itertools
import math
from collections.abc import Iterable, Iterator

from gridprep.llm.external_lists import (
    QueueFactory,
    dense_ranks,
    fetch_rows,
    external_sort,
)
from gridprep.llm.spilling_queue import SpillingQueue

# (start position, first symbol, run length of that symbol, preceding symbols back to the previous LMS position)
Suffix = tuple[int, int, int, tuple[int, ...]]

# Sorted suffixes, each paired with its LCP length with the previous suffix.
Scan = Iterable[tuple[Suffix, int]]

_LMS_SENTINEL: Suffix = (0, 0, 1, ())


def sort_suffixes(
    text: Iterable[int], queue_factory: QueueFactory
) -> Iterator[tuple[int, int]]:
    """Yield each suffix's start position and its LCP length with the previous suffix, in ascending suffix order.

    ``text`` must hold positive integers and end in a single 0. A queued tuple grows with its LCP and the
    distance between two LMS positions, so this works best on concatenations of short, distinct strings.
    """
    ascending = _induce(_sort_lms_suffixes(text, queue_factory), 1, queue_factory())
    (sentinel_pos, *_), _, _ = next(ascending)
    yield sentinel_pos, 0
    l_suffixes = ((suffix, lcp) for suffix, lcp, is_seed in ascending if not is_seed)
    descending = _induce(_reverse_scan(l_suffixes, queue_factory), -1, queue_factory())
    for suffix, lcp in _reverse_scan(
        (entry[:2] for entry in descending), queue_factory
    ):
        yield suffix[0], lcp


def _iter_lms_suffixes(text: Iterable[int]) -> Iterator[Suffix]:
    """Yield the LMS suffixes in text order. Each starts a run of a symbol smaller than both its neighbours."""
    runs = ((symbol, len(list(group))) for symbol, group in itertools.groupby(text))
    start, preceding = 0, []
    for (symbol, run_length), (next_symbol, _) in itertools.pairwise(
        itertools.chain(runs, [(math.inf, 0)])
    ):
        if symbol < next_symbol and (not preceding or symbol < preceding[-1]):
            yield start, symbol, run_length, tuple(preceding)
            preceding = []
        preceding += [symbol] * run_length
        start += run_length


def _sort_lms_suffixes(text: Iterable[int], queue_factory: QueueFactory) -> Scan:
    """Sort the LMS suffixes by replacing each LMS substring with its rank and suffix-sorting the reduced string."""
    lms_table = queue_factory()

    def iter_lms_substrings() -> Iterator[tuple]:
        lms_pairs = itertools.pairwise(
            itertools.chain(_iter_lms_suffixes(text), [_LMS_SENTINEL])
        )
        for index, (lms_suffix, (_, symbol, run_length, preceding)) in enumerate(
            lms_pairs
        ):
            # An LMS substring ends in an S-type symbol, so it sorts after any longer one that it is a prefix of.
            substring = (*preceding, *[symbol] * run_length, math.inf)
            lms_table.push((index, lms_suffix, substring))
            yield substring

    ranks, has_ties = dense_ranks(iter_lms_substrings(), queue_factory)
    if has_ties:
        order = sort_suffixes(ranks, queue_factory)
    else:
        order = (
            (index, 0)
            for _, index in external_sort(zip(ranks, itertools.count()), queue_factory)
        )

    # The LCP of adjacent suffixes covers their equal LMS substrings plus the common prefix of the first unequal pair.
    lookup_indices = (
        (index, index + reduced_lcp, prev_index + reduced_lcp)
        for (prev_index, _), (index, reduced_lcp) in itertools.pairwise(
            itertools.chain([(0, 0)], order)
        )
    )
    for (
        (_, lms_suffix, _),
        (_, mismatch_suffix, substring),
        (_, _, prev_substring),
    ) in fetch_rows(lookup_indices, lms_table, queue_factory):
        n_equal = next(
            (i for i, (a, b) in enumerate(zip(substring, prev_substring)) if a != b), 0
        )
        yield lms_suffix, mismatch_suffix[0] - lms_suffix[0] + n_equal


def _induce(
    seeds: Scan, direction: int, queue: SpillingQueue
) -> Iterator[tuple[Suffix, int, bool]]:
    """Yield (suffix, LCP, is_seed) for the seeds and the suffixes they induce, ascending (1) or descending (-1).

    Each suffix enqueues the one starting a symbol earlier, if that comes later in the scan. The LCP of two
    suffixes enqueued under the same symbol is one more than that of the suffixes that induced them.
    ``match_since[d]`` is the step since which all scanned suffixes have shared more than d symbols, which
    gives the LCP with the suffix at any earlier step.
    """
    for step, (suffix, lcp) in enumerate(seeds):
        queue.push((direction * suffix[1], True, step, suffix, lcp))
    match_since = ()
    prev_key = None
    prev_is_seed = True
    prev_enqueued_at = 0
    prev_run_length = 0
    for step, (key, is_seed, enqueued_at, suffix, lcp_state) in enumerate(
        queue.drain()
    ):
        start, symbol, run_length, preceding = suffix
        if key != prev_key:
            lcp = 0
        elif not is_seed:
            lcp = 1 + bisect.bisect_right(lcp_state, prev_enqueued_at)
        else:
            # At the boundary between L-type and S-type suffixes, only the run of the first symbol is shared.
            lcp = lcp_state if prev_is_seed else min(run_length, prev_run_length)
        prev_key = key
        prev_is_seed = is_seed
        prev_enqueued_at = enqueued_at
        prev_run_length = run_length
        yield suffix, lcp, is_seed

        match_since = match_since[:lcp] + (step - 1,) * (lcp - len(match_since))
        if preceding and (
            direction * preceding[-1] > key or (preceding[-1] == symbol and not is_seed)
        ):
            induced = (
                start - 1,
                preceding[-1],
                run_length + 1 if preceding[-1] == symbol else 1,
                preceding[:-1],
            )
            queue.push((direction * preceding[-1], False, step, induced, match_since))


def _reverse_scan(scan: Scan, queue_factory: QueueFactory) -> Scan:
    """Reverse a scan, shifting the LCP values so that each still refers to the previous suffix."""
    lcp = 0
    for _, suffix, next_lcp in external_sort(
        ((-step, *entry) for step, entry in enumerate(scan)), queue_factory
    ):
        yield suffix, lcp
        lcp = next_lcp
