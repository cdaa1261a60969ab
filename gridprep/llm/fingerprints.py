"""Text fingerprints that can be diffed to recover the paragraphs that changed.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) over a text's
set of ``paragraphs``. Each paragraph's 64-bit digest is inserted into three cells, each of which stores
a count, the XOR of its digests and the XOR of their checksums. Subtracting two tables cancels the common
paragraphs. The difference is decoded by peeling: a pure cell (one with a single digest) yields that digest,
and removing it from its other cells makes more cells pure, until the table is empty or no pure cell remains.

Everything is implemented as Spark SQL expressions. Tables are sparse: only non-empty cells are stored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from gridprep.functions.sql import let, literal

N_HASHES = 3

# Minimum factor by which the table grows when peeling fails and is retried.
GROWTH_FACTOR = 4
# Minimum cells per paragraph in each subtable on retry, so that one pass nearly always recovers every digest.
ROOM = 16
# Enough retries to reach subtables so large that no two digests collide in all of their cells.
_MAX_RETRIES = 14

# Minimum and maximum number of code points after which a long line is split.
MIN_PARAGRAPH_CHARS = 64
MAX_PARAGRAPH_CHARS = 256

_PARAGRAPH_BODY_PATTERN = f".{{{MIN_PARAGRAPH_CHARS},{MAX_PARAGRAPH_CHARS}}}?"
# Paragraph boundary rules in priority order. With (?d), a dot matches any character except a line feed.
_PARAGRAPH_PATTERN = "(?d)" + "|".join(
    (
        rf"{_PARAGRAPH_BODY_PATTERN}(?:[.!?] |[。！？])",
        rf".{{1,{MAX_PARAGRAPH_CHARS}}}+(?!.)",
        rf"{_PARAGRAPH_BODY_PATTERN}(\S) (?=\1)",
        rf".{{{MAX_PARAGRAPH_CHARS}}}",
    )
)

_EMPTY_DIGESTS = "CAST(array() AS array<bigint>)"


def paragraphs(text_col: str) -> Column:
    """Split ``text_col`` into paragraphs, in order. Peeling recovers their ``xxhash64`` digests.

    Each line is a paragraph. Long lines are split by content-defined chunking, so an edit affects only
    nearby paragraphs. The split follows the first sentence end between ``MIN_PARAGRAPH_CHARS`` and
    ``MAX_PARAGRAPH_CHARS``. If there is none and the line continues past that range, it is split at the
    first space in the range between two equal characters, or else at ``MAX_PARAGRAPH_CHARS``. Blank
    paragraphs are dropped, and a null text yields an empty array.
    """
    return expr(_split_paragraphs(_quote_identifier(text_col))).alias("paragraphs")


def fingerprint(text_col: str, n_cells: int = 48) -> Column:
    """Compute the fingerprint of ``text_col``, serialized as a string of at most ``n_cells`` cells.

    Equal sets of paragraphs give equal fingerprints. Null, empty and blank texts have no paragraphs.
    """
    return expr(
        let(
            "sketch",
            _build_sketch(_quote_identifier(text_col), n_cells),
            _serialize_sketch("sketch"),
        )
    )


def diff_fingerprints(old_col: str, new_col: str, n_cells: int = 48) -> Column:
    """Diff two columns of stored ``n_cells``-cell fingerprints without reading the original texts.

    Returns the same change struct as ``compare_versions``, without the ``fingerprint`` field. The result is null
    if either input is null or peeling fails, which happens once more than about ``n_cells`` / 1.5 paragraphs differ.
    """
    peeled = _peel_cells(
        _subtract_cells("both[0].cells", "both[1].cells"), str(_subtable_size(n_cells))
    )
    change = let(
        "outcome",
        peeled,
        f"IF(outcome.done, named_struct({_change_fields('outcome', 'both[0].n')}), NULL)",
    )
    parsed = f"transform(array({_quote_identifier(old_col)}, {_quote_identifier(new_col)}), printed -> {_parse_fingerprint('printed')})"
    return expr(
        f"IF({_quote_identifier(old_col)} IS NULL OR {_quote_identifier(new_col)} IS NULL, NULL, {let('both', parsed, change)})"
    )


def compare_versions(
    df: DataFrame, text_col: str, version_cols: Sequence[str], n_cells: int = 48
) -> DataFrame:
    """Add or replace the ``fingerprint`` of ``text_col`` and the ``changes`` from it to each of ``version_cols``.

    Each change holds the version's ``fingerprint``, the sorted ``xxhash64`` digests of the ``removed`` and
    ``added`` paragraphs, ``likeness`` (the Jaccard similarity of the two paragraph sets) and the ``n_cells``
    used to decode it. If the fingerprints are too small to peel, the difference is rebuilt with at least
    ``GROWTH_FACTOR`` times the cells until peeling succeeds, so every change is complete. Empty cells are not
    stored and a lightly loaded table peels in few passes, so a retry is sized to fit all paragraphs at once.

    Null, empty and blank texts have no paragraphs, and two such texts have a ``likeness`` of 1. Duplicate
    paragraphs count once, and texts are never truncated. Rows, including duplicates, are processed
    independently. Other columns are passed through regardless of name, and empty input returns no rows.
    """
    subtable_size = _subtable_size(n_cells)
    first_attempt = _peel_cells(
        _subtract_cells("sketches[0].cells", "version.cells"), f"{subtable_size}L"
    )
    n_paragraphs = "size(sketches[0].digests) + size(version.digests)"
    retry_size = f"greatest({GROWTH_FACTOR} * attempt.size, {ROOM}L * ({n_paragraphs}))"
    signed_entries = f"concat({_entries('sketches[0].digests', 1, 'larger')}, {_entries('version.digests', -1, 'larger')})"
    retry = let("larger", retry_size, _peel_cells(_sum_cells(signed_entries), "larger"))
    retry_step = f"(attempt, _) -> IF(attempt.done, attempt, {retry})"
    peeled = f"aggregate(sequence(1, {_MAX_RETRIES}), {first_attempt}, {retry_step})"
    fields = f"'fingerprint', {_serialize_sketch('version')}, {_change_fields('outcome', 'size(sketches[0].digests)')}"
    change = let("outcome", peeled, f"named_struct({fields})")
    changes = f"transform(slice(sketches, 2, {len(version_cols)}), version -> {change})"
    texts = ", ".join(
        f"string({_quote_identifier(name)})" for name in (text_col, *version_cols)
    )
    sketches = f"transform(array({texts}), whole -> {_build_sketch('whole', n_cells)})"
    result_struct = let(
        "sketches",
        sketches,
        f"named_struct('own', {_serialize_sketch('sketches[0]')}, 'changes', {changes})",
    )
    compared_df = df.withColumn("changes", expr(result_struct))
    return compared_df.withColumns(
        {"fingerprint": col("changes.own"), "changes": col("changes.changes")}
    )


def _subtable_size(n_cells: int) -> int:
    """Return the number of cells per subtable. Each hash function has its own subtable."""
    if n_cells < N_HASHES or n_cells % N_HASHES:
        raise ValueError(f"n_cells must be a positive multiple of {N_HASHES}")
    return n_cells // N_HASHES


def _split_paragraphs(text: str) -> str:
    return rf"filter(regexp_extract_all(nvl({text}, ''), {literal(_PARAGRAPH_PATTERN)}, 0), piece -> piece RLIKE r'\S')"


def _build_sketch(text: str, n_cells: int) -> str:
    digests = f"array_distinct(transform({_split_paragraphs(text)}, piece -> xxhash64(piece)))"
    return let(
        "own",
        digests,
        f"named_struct('digests', own, 'cells', {_table('own', str(_subtable_size(n_cells)))})",
    )


def _table(digests: str, subtable_size: str) -> str:
    return _sum_cells(_entries(digests, 1, subtable_size))


def _cell(index: str, count: str, digest_xor: str, checksum_xor: str) -> str:
    return f"named_struct('place', {index}, 'n', {count}, 'digests', {digest_xor}, 'checks', {checksum_xor})"


def _checksum(digest: str) -> str:
    return f"shiftrightunsigned(xxhash64({digest}), 16)"


def _is_pure_cell(cell: str) -> str:
    """Build a predicate that checks whether the cell holds exactly one digest."""
    return f"abs({cell}.n) = 1 AND {cell}.checks = {_checksum(f'{cell}.digests')}"


def _entries(digests: str, sign: int, subtable_size: str) -> str:
    """Build the unaggregated cell updates that insert (``sign`` = 1) or delete (-1) the digests.

    A digest is already a hash, so each subtable derives its cell index from a different third of the bits.
    """
    bits = 64 // N_HASHES
    indices = (
        f"{subtable} * {subtable_size} + pmod(shiftright(digest, {bits * subtable}), {subtable_size})"
        for subtable in range(N_HASHES)
    )
    cells = (_cell(index, f"{sign}L", "digest", "checks") for index in indices)
    checksums = f"transform({digests}, digest -> {_checksum('digest')})"
    return f"flatten(zip_with({digests}, {checksums}, (digest, checks) -> array({', '.join(cells)})))"


def _sum_cells(entries: str, lone: str = "sorted[start]") -> str:
    """Aggregate entries by cell index and drop empty cells. Grouping is sort-based and takes O(n log n).

    An index whose only entry is ``sorted[start]`` yields the cell ``lone``, or is dropped if that is null.
    """
    start_markers = (
        "transform(places, (place, i) -> IF(place = get(places, i - 1), -1, i))"
    )
    group_starts = let("places", "sorted.place", f"array_remove({start_markers}, -1)")
    n_remaining = "nvl(get(starts, k + 1), size(sorted)) - start - 1"
    merged = _cell(
        "total.place",
        "total.n + entry.n",
        "total.digests ^ entry.digests",
        "total.checks ^ entry.checks",
    )
    total = f"aggregate(slice(sorted, start + 2, {n_remaining}), sorted[start], (total, entry) -> {merged})"
    cell = f"IF({n_remaining} = 0, {lone}, {total})"
    non_empty = f"filter(transform(starts, (start, k) -> {cell}), cell -> cell.digests <> 0 OR cell.n <> 0)"
    return let(
        "sorted", f"sort_array({entries})", let("starts", group_starts, non_empty)
    )


def _subtract_cells(old_cells: str, new_cells: str) -> str:
    negated = _cell("cell.place", "-cell.n", "cell.digests", "cell.checks")
    return _sum_cells(f"concat({old_cells}, transform({new_cells}, cell -> {negated}))")


def _peel_cells(cells: str, subtable_size: str) -> str:
    """Decode a table into a struct of ``removed`` and ``added`` digests, the subtable ``size`` and a ``done`` flag.

    Each pass deletes every digest found in a pure cell, so it empties at least one cell. Pure cells are dropped
    directly, along with the single entry that would have cancelled each. A digest occupies an odd number of
    cells, so the XOR of all cells equals the XOR of all digests. If the digests recovered in a pass match that
    XOR, the table is fully decoded and the aggregation is skipped.
    """
    pure_cells = f"filter(state.cells, cell -> {_is_pure_cell('cell')})"
    impure_cells = f"filter(state.cells, cell -> NOT ({_is_pure_cell('cell')}))"
    removed, added = (
        f"array_distinct(filter(pure, cell -> cell.n = {sign}).digests)"
        for sign in (1, -1)
    )
    entries = f"concat({impure_cells}, {_entries('gone', -1, subtable_size)}, {_entries('come', 1, subtable_size)})"
    summed_cells = _sum_cells(
        entries, lone=f"IF({_is_pure_cell('sorted[start]')}, NULL, sorted[start])"
    )
    remaining_cells = f"IF(aggregate(concat(state.cells.digests, gone, come), 0L, (a, b) -> a ^ b) = 0, array(), {summed_cells})"
    next_state = f"named_struct('cells', {remaining_cells}, 'removed', state.removed || gone, 'added', state.added || come)"
    peel_step = let(
        "pure",
        pure_cells,
        f"IF(size(pure) > 0, {let('gone', removed, let('come', added, next_state))}, NULL)",
    )
    initial_state = f"named_struct('cells', difference, 'removed', {_EMPTY_DIGESTS}, 'added', {_EMPTY_DIGESTS})"
    result_struct = f"""named_struct(
        'done', size(state.cells) <=> 0, 'size', {subtable_size}, 'removed', state.removed, 'added', state.added)"""
    aggregate_args = f"sequence(0, size(difference)), {initial_state}, (state, _) -> IF(size(state.cells) > 0, {peel_step}, state)"
    return let(
        "difference", cells, f"aggregate({aggregate_args}, state -> {result_struct})"
    )


def _change_fields(peeled: str, n_old: str) -> str:
    similarity = f"nvl(try_divide({n_old} - size({peeled}.removed), {n_old} + size({peeled}.added)), 1D)"
    return (
        f"'removed', sort_array({peeled}.removed), 'added', sort_array({peeled}.added), "
        f"'likeness', {similarity}, 'n_cells', {N_HASHES}L * {peeled}.size"
    )


def _serialize_sketch(sketch: str) -> str:
    """Serialize a sketch as its paragraph count followed by each cell's four fields in hexadecimal."""
    cell = "concat_ws(',', hex(cell.place), hex(cell.n), hex(cell.digests), hex(cell.checks))"
    return f"concat_ws(';', string(size({sketch}.digests)), transform({sketch}.cells, cell -> {cell}))"


def _parse_fingerprint(serialized: str) -> str:
    fields = "transform(split(part, ','), number -> bigint(conv(number, 16, -10)))"
    cell = let("numbers", fields, _cell(*(f"numbers[{i}]" for i in range(4))))
    cells = f"transform(slice(parts, 2, size(parts)), part -> {cell})"
    return let(
        "parts",
        f"split({serialized}, ';')",
        f"named_struct('n', int(parts[0]), 'cells', {cells})",
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
