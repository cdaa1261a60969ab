"""Find byte windows shared between the fragments of one shard, using the shard's suffix array.

Each fragment has two *contexts*, read backward and forward from the start of its anchor. A context is
split into blocks and prefixed with a *marker* that identifies its anchor and side. The ranks of all markers
and blocks form the shard's text. Markers rank above blocks, so the suffix array ends with the sorted
contexts, grouped by anchor, and the longest common prefix (LCP) gives the match length between neighbours.

The shard is streamed through spilling queues. Apart from those, only a few anchors' contexts are held in memory.
"""

import gc
import itertools
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from gridprep.llm.batches import common_prefix_length
from gridprep.llm.external_lists import QueueFactory, dense_ranks, fetch_rows
from gridprep.llm.induced_sort import sort_suffixes

# Number of bytes per symbol in a shard's text.
BLOCK_BYTES = 128

# Approximate number of contexts per search batch. An anchor is never split across batches.
BATCH_ARMS = 8192

_BLOCK, _MARK = b"\x00", b"\x01"
_BACKWARD, _FORWARD = 0, 1


class Fragment(NamedTuple):
    """Text whose anchor starts at byte offset ``lead``. ``origin`` is caller metadata, passed through unchanged."""

    anchor: int
    text: bytes
    lead: int
    origin: tuple


class _AnchorContext(NamedTuple):
    shared: int
    anchor: int
    side: int
    fragment: int
    length: int
    origin: tuple


def find_repeated_parts(
    fragments: Iterable[Fragment], window: int, queue_factory: QueueFactory
) -> Iterator[tuple[tuple, int, int]]:
    """Yield (origin, bytes before, bytes after) for each fragment sharing a window with another of the same anchor.

    The byte counts give the repeated span relative to the start of the anchor. A window is repeated
    if another fragment matches both contexts over the full extent of the window.
    """
    batch: list[_AnchorContext] = []
    with _gc_disabled():
        for _, contexts in itertools.groupby(
            _sort_contexts(fragments, queue_factory), attrgetter("anchor")
        ):
            batch += contexts
            if len(batch) >= BATCH_ARMS:
                yield from _find_shared_windows(batch, window)
                batch = []
    if batch:
        yield from _find_shared_windows(batch, window)


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Pause garbage collection. Queued tuples have no reference cycles, and scanning them takes half the runtime."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


def _sort_contexts(
    fragments: Iterable[Fragment], queue_factory: QueueFactory
) -> Iterator[_AnchorContext]:
    """Yield contexts sorted by anchor, side and bytes.

    ``shared`` is the LCP with the previous context in bytes, or -1 for the first of each anchor and side.
    """
    symbol_table, n_non_markers = queue_factory(), 0

    def record_symbols() -> Iterator[bytes]:
        nonlocal n_non_markers
        for position, (symbol, context) in enumerate(_iter_symbols(fragments)):
            symbol_table.push((position, symbol, context))
            n_non_markers += context is None
            yield symbol

    text, _ = dense_ranks(record_symbols(), queue_factory)
    marker_suffixes = itertools.islice(
        sort_suffixes(text, queue_factory), n_non_markers, None
    )
    lookup_positions = (
        (start, start + lcp, prev_start + lcp)
        for (prev_start, _), (start, lcp) in itertools.pairwise(
            itertools.chain([(0, 0)], marker_suffixes)
        )
    )
    for (start, _, context), (mismatch_pos, current, _), (_, previous, _) in fetch_rows(
        lookup_positions, symbol_table, queue_factory
    ):
        anchor, side, fragment_id, length, origin = context
        lcp_bytes = (mismatch_pos - start - 1) * BLOCK_BYTES + common_prefix_length(
            current[1:], previous[1:]
        )
        yield _AnchorContext(
            min(lcp_bytes, length) if mismatch_pos > start else -1,
            anchor,
            side,
            fragment_id,
            length,
            origin,
        )


def _iter_symbols(
    fragments: Iterable[Fragment],
) -> Iterator[tuple[bytes, tuple | None]]:
    """Yield the shard's symbols, with context metadata on each marker. Every context ends with a partial block."""
    for fragment_id, (anchor, text, anchor_offset, origin) in enumerate(fragments):
        for side, context in (
            (_BACKWARD, text[:anchor_offset][::-1]),
            (_FORWARD, text[anchor_offset:]),
        ):
            yield _MARK + anchor.to_bytes(8, signed=True) + bytes([side]), (
                anchor,
                side,
                fragment_id,
                len(context),
                origin,
            )
            for start in range(0, len(context) + 1, BLOCK_BYTES):
                yield _BLOCK + context[start : start + BLOCK_BYTES], None
    yield b"", None


def _find_shared_windows(
    contexts: list[_AnchorContext], window: int
) -> Iterator[tuple[tuple, int, int]]:
    backward, forward = (
        _SortedContexts([ctx for ctx in contexts if ctx.side == side])
        for side in (_BACKWARD, _FORWARD)
    )
    n_fragments = len(backward.arms)
    bytes_before, bytes_after = np.zeros((2, n_fragments), np.int32)
    for anchor_offset in range(max(ctx.shared for ctx in backward.arms) + 1):
        window_ids = backward.classes(anchor_offset) * (
            n_fragments + 1
        ) + forward.classes(window - anchor_offset)
        _, inverse, counts = np.unique(
            window_ids, return_inverse=True, return_counts=True
        )
        is_repeated = counts[inverse] > 1
        bytes_before[is_repeated] = anchor_offset
        bytes_after[is_repeated & (bytes_after == 0)] = window - anchor_offset
    for i in np.flatnonzero(bytes_after):
        yield backward.arms[backward.places[i]].origin, int(bytes_before[i]), int(
            bytes_after[i]
        )


class _SortedContexts:
    """The sorted contexts of one side (``arms``) and their indices in fragment order (``places``)."""

    def __init__(self, contexts: list[_AnchorContext]):
        self.arms = contexts
        self.places = np.argsort([ctx.fragment for ctx in contexts])
        self._shared = np.array([ctx.shared for ctx in contexts])

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return an equivalence class id per fragment, grouping contexts by their first ``prefix_length`` bytes."""
        return np.cumsum(self._shared < prefix_length)[self.places]
