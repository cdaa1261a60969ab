"""Split texts into minimizer-based fragments so that identical windows share a partition key.

Each sliding window selects an *anchor* (its minimizer), a shorter substring determined only by the window's
content. Identical windows select the same anchor at the same offset. A *fragment* spans the consecutive
windows that select the same anchor occurrence, so fragments can be sharded by anchor without missing a duplicate.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash

from gridprep.llm.batches import to_flat_bytes

FRAGMENT_SCHEMA = """struct<start: int, length: int, lead: int, anchor: long, digest: long,
    has_copy: boolean, is_copy: boolean, busy: boolean, aside: boolean>"""

# An anchor is hot if its distinct fragments in a batch exceed this count plus this fraction of all fragments.
HOT_ANCHOR_FRAGMENTS = 12
HOT_ANCHOR_FRACTION = 0.001

# Windows per chunk during anchor selection, sized so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


def split_into_fragments(
    texts: pa.BinaryArray, window: int, anchor_bytes: int
) -> pa.ListArray:
    """Return each text's fragments, with the anchor offset (``lead``) and hashes of the anchor and the fragment.

    Flags are computed within this batch: ``has_copy`` if an identical fragment exists, ``is_copy`` if an earlier
    one does, and ``busy`` if the anchor is hot. An anchor as long as the window is never hot. ``aside`` is set
    where ``is_copy`` is, and on every fragment of a hot anchor except the first.
    """
    data, offsets = to_flat_bytes(texts)
    buffer = data.tobytes() + bytes(8)
    change_points, anchor_starts = _find_anchor_changes(
        buffer, len(data) - window + 1, window, anchor_bytes
    )
    window_stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.unique(np.concatenate([change_points, offsets, window_stops]))
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] < window_stops[text_indices]
    text_indices = text_indices[in_bounds]
    starts = bounds[:-1][in_bounds]
    ends = bounds[1:][in_bounds] + window - 1
    anchor_starts = anchor_starts[np.searchsorted(change_points, starts, "right") - 1]
    fields = {
        "start": (starts - offsets[text_indices]).astype(np.int32),
        "length": (ends - starts).astype(np.int32),
        "lead": (anchor_starts - starts).astype(np.int32),
        "anchor": _hash_ranges(buffer, anchor_starts, anchor_starts + anchor_bytes),
        "digest": _hash_ranges(buffer, starts, ends),
    }
    _, first_by_digest, digest_ids, digest_counts = np.unique_all(fields["digest"])
    _, first_by_anchor, anchor_ids, _ = np.unique_all(fields["anchor"])
    is_hot = np.bincount(
        anchor_ids[first_by_digest], minlength=len(anchor_ids)
    ) > HOT_ANCHOR_FRAGMENTS + HOT_ANCHOR_FRACTION * len(anchor_ids)
    fields["has_copy"], fields["is_copy"] = digest_counts[
        digest_ids
    ] > 1, first_by_digest[digest_ids] < np.arange(len(digest_ids))
    fields["busy"] = is_hot[anchor_ids] & (anchor_bytes < window)
    fields["aside"] = fields["is_copy"] | fields["busy"] & (
        first_by_anchor[anchor_ids] < np.arange(len(anchor_ids))
    )
    list_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_changes(
    buffer: bytes, n_windows: int, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows whose anchor differs from the previous window's, and those anchors' start offsets."""
    change_points = [np.empty(0, np.int64)]
    anchor_starts = [np.empty(0, np.int64)]
    prev_anchor = -1
    for chunk_start in range(0, n_windows, _CHUNK_SIZE):
        ranks = _rank_anchors(
            buffer,
            chunk_start,
            min(_CHUNK_SIZE, n_windows - chunk_start) + window - 1,
            anchor_bytes,
        )
        keys = ranks.astype(np.int64) << 31 | np.arange(
            chunk_start, chunk_start + len(ranks)
        )
        selected = _sliding_minima(keys, window - anchor_bytes + 1) & 0x7FFFFFFF
        changed = np.flatnonzero(np.diff(selected, prepend=prev_anchor) != 0)
        change_points.append(chunk_start + changed)
        anchor_starts.append(selected[changed])
        prev_anchor = selected[-1]
    return np.concatenate(change_points), np.concatenate(anchor_starts)


def _rank_anchors(
    buffer: bytes, start: int, n_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Rank each candidate anchor in a byte range by a hash of its two ends. The lowest rank is selected.

    An anchor whose first and last thirds have the same minimum hash ranks last. It is likely part of a
    periodic run, where it would recur and start a new fragment every few bytes.
    """
    width = min(anchor_bytes, 8)
    # Read eight bytes at every position; the shifted multiplier keeps only the first ``width``.
    words = np.ndarray(n_bytes - width + 1, "<u8", buffer, offset=start, strides=(1,))
    multiplier = np.uint64(0x9E3779B97F4A7C15) << np.uint64(64 - 8 * width)
    ngram_hashes = ((words * multiplier) >> 33).astype(np.uint32)
    span = anchor_bytes - width
    ranks = (
        ngram_hashes[: len(ngram_hashes) - span] * np.uint32(0x85EBCA6B)
        + ngram_hashes[span:]
    ) >> 1
    if span >= 3:
        min_hashes = _sliding_minima(ngram_hashes, span // 3)
        ranks[min_hashes[: len(ranks)] == min_hashes[-len(ranks) :]] |= np.uint32(
            1 << 31
        )
    return ranks


def _hash_ranges(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    substrings = map(
        buffer.__getitem__,
        itertools.starmap(slice, zip(starts.tolist(), ends.tolist(), strict=True)),
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, substrings), np.uint64, len(starts)
    ).view(np.int64)
