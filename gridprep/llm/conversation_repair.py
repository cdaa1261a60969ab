"""Repair the turn structure of arbitrarily long conversations using rank-convergence parallel Viterbi.

Rows are range-partitioned, sorted and split into chunks, so a long conversation spans many tasks. Each chunk
depends on the cost vector of the chunks after it. It starts from an initial guess, and fix-up passes rerun it
with the vectors that other chunks produce. A rerun stops once its costs differ from the first run's only by a
constant, usually within a few rows (Maleki, Musuvathi and Mytkowicz, 2014). The passes use one symbol per row.
"""

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    lit,
    map_concat,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gridprep.functions.sql import to_columns, let, literal
from gridprep.llm.corpus import skew_safe_join, stored
from gridprep.llm.role_paths import (
    TERMINAL_COST_VECTOR,
    BLANK,
    DUPLICATE,
    EDIT_COSTS,
    START,
    STATES,
    TRUNCATION_COST,
    RoleSequenceSolver,
)
from gridprep.operators.ordering import range_partition_and_sort, with_row_number

# Maximum rows per chunk. This does not affect the repair results.
DEFAULT_CHUNK_ROWS = 256

_WHITESPACE = " \t\n\v\f\r"
_CHUNK_SCHEMA = "conv_id long, alone boolean, turns array<long>, roles array<string>, texts array<string>, symbols string"
_PLAN_SCHEMA = "struct<audit: string, sources: array<int>, roles: array<string>>"
_NOT_CONVERGED = "array_min(map_values(outcomes)) < array_max(map_values(outcomes))"

Batches = Iterator[pa.RecordBatch]


def repair_conversations(
    turns_df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Apply the minimum-cost repair to rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per chunk.

    Each row is flagged with the first defect that applies: *blank*; *duplicate*, if the same role and text appear
    earlier in the conversation; *truncated*, if it does not end in '.', '!' or '?'. Blank and duplicate rows are
    deleted. Other rows are kept, deleted or relabeled as user or assistant, and empty turns are inserted,
    so that the role initials match ``(s?(ua)+)?``. Edit costs are defined in ``role_paths``. Ties between
    equal-cost repairs are broken by the lexicographic order of their edit codes.

    A conversation's chunks are ordered by ``position``; if ``alone`` is true, the chunk is the whole conversation.
    Each chunk has its rows' ``turns`` and ``initials`` (o for any other role); ``blank``, ``duplicate`` and
    ``truncated`` counts; its share of the ``cost`` and the ``audit`` trail; and its ``repaired`` roles and texts.

    Rows are ordered by turn (nulls first), then role and text. A null role or text is treated as empty, and rows
    with a null ``conv_id`` form one conversation. Repeated rows count as duplicates. Texts are never split or
    shortened, other columns are ignored, and empty input gives empty output.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    chunks = stored(_build_chunks(turns_df, chunk_rows))
    standalone_df = chunks.where("alone").selectExpr(
        "*", f"{START} AS state", f"{TERMINAL_COST_VECTOR} AS vector", "true AS closes"
    )
    linked_df = chunks.where("NOT alone")
    linked_df = linked_df.drop("symbols").join(
        _resolve_chunk_boundaries(_mark_cross_chunk_duplicates(linked_df)), "position"
    )
    return _apply_repairs(standalone_df.withColumn("alone", lit(True))).union(
        _apply_repairs(linked_df.withColumn("alone", lit(False)))
    )


def explode_repaired_turns(repairs_df: DataFrame) -> DataFrame:
    """Flatten the output of ``repair_conversations`` into ``conv_id``, zero-based ``turn``, ``role`` and ``text``."""
    keyed_df = repairs_df.selectExpr("struct(conv_id) AS conv", "position", "repaired")
    return (
        with_row_number(
            keyed_df, ["conv"], "n_so_far", "position", weight="size(repaired)"
        )
        .selectExpr(
            "conv.conv_id",
            "n_so_far - size(repaired) AS n_before",
            "posexplode(repaired) AS (i, said)",
        )
        .selectExpr("conv_id", "n_before + i AS turn", "said.*")
    )


def build_repair_report(repairs_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` to one row per conversation, excluding the texts.

    ``gaps`` counts the turn numbers missing between the minimum and maximum, and ``illegal`` counts
    invalid role transitions between adjacent rows. ``audit`` is the only value whose size grows with
    the conversation, by one character per edit.
    """
    non_null_turns = "array_compact(turns)"
    chunk_summary = f"""struct(position, audit, left(initials, 1) AS opening, right(initials, 1) AS closing,
        array_min({non_null_turns}) AS low, array_max({non_null_turns}) AS high)"""
    valid_transition = "'(?=su|ua|au)'"

    def count_boundary_matches(condition: str) -> str:
        return f"size(filter(chunks, (next, i) -> {let('prior', 'get(chunks, i - 1)', condition)}))"

    return (
        repairs_df.groupBy("conv_id")
        .agg(
            *to_columns(
                f"sort_array(collect_list({chunk_summary})) AS chunks",
                f"sum(size(array_distinct({non_null_turns}))) AS n_turns",
                f"sum(length(initials) - regexp_count(initials, {valid_transition})) - 1 AS n_unexplained",
                *(
                    f"sum({name}) AS {name}"
                    for name in ("blank", "duplicate", "truncated", "cost")
                ),
            )
        )
        .withColumn(
            "n_turns",
            expr(f"n_turns - {count_boundary_matches('prior.high = next.low')}"),
        )
        .selectExpr(
            "conv_id",
            "IF(n_turns = 0, 0, try_subtract(array_max(chunks.high), array_min(chunks.low)) - (n_turns - 1)) AS gaps",
            "blank",
            "duplicate",
            "truncated",
            f"n_unexplained - {count_boundary_matches(f'prior.closing || next.opening RLIKE {valid_transition}')} AS illegal",
            "cost",
            "array_join(chunks.audit, '') AS audit",
        )
    )


def _role_symbol(role_expr: str) -> str:
    return f"IF(left({role_expr}, 1) IN ('s', 'u', 'a'), left({role_expr}, 1), 'o')"


def _build_chunks(turns_df: DataFrame, chunk_rows: int) -> DataFrame:
    """Sort and chunk the turns, shuffling the texts once. The source partition id lets identical rows be split too."""
    normalized_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        *(f"nvl(string({name}), '') AS {name}" for name in ("role", "text")),
        "spark_partition_id() AS origin",
    )
    symbol_expr = f"""CASE WHEN ending = '' THEN '{BLANK}'
        WHEN ending IN ('.', '!', '?') THEN {_role_symbol("role")} ELSE upper({_role_symbol("role")}) END"""
    return (
        range_partition_and_sort(normalized_df, normalized_df.columns)
        .selectExpr(
            "*", f"right(trim(TRAILING {literal(_WHITESPACE)} FROM text), 1) AS ending"
        )
        .selectExpr("conv_id", "turn", "role", "text", f"{symbol_expr} AS symbol")
        .mapInArrow(partial(_split_into_chunks, chunk_rows), _CHUNK_SCHEMA)
        .withColumn("position", monotonically_increasing_id())
    )


def _split_into_chunks(chunk_rows: int, batches: Batches) -> Batches:
    """Chunk sorted rows and flag duplicates within each chunk. A batch's first and last conversations may span batches."""
    for batch in filter(len, batches):
        conv_codes, role_codes, text_codes = (
            batch[name].dictionary_encode("encode").indices.to_numpy()
            for name in ("conv_id", "role", "text")
        )
        is_chunk_start = (
            np.arange(len(batch)) - np.searchsorted(conv_codes, conv_codes)
        ) % chunk_rows == 0
        starts = np.flatnonzero(is_chunk_start)
        chunk_convs = conv_codes[starts]
        is_standalone = (
            (np.bincount(chunk_convs)[chunk_convs] == 1)
            & (chunk_convs > 0)
            & (chunk_convs < chunk_convs[-1])
        )
        is_first = np.zeros(len(batch), bool)
        is_first[
            np.unique(
                (np.cumsum(is_chunk_start) * len(batch) + role_codes) * len(batch)
                + text_codes,
                return_index=True,
            )[1]
        ] = True
        symbols = pc.if_else(
            pc.or_(is_first, pc.equal(batch["symbol"], BLANK)),
            batch["symbol"],
            DUPLICATE,
        )
        offsets = np.append(starts, len(batch)).astype(np.int32)
        *list_columns, symbols = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (*batch.columns[1:4], symbols)
        )
        yield pa.record_batch(
            [
                batch["conv_id"].take(starts),
                is_standalone,
                *list_columns,
                pc.binary_join(symbols, ""),
            ],
            ["conv_id", "alone", "turns", "roles", "texts", "symbols"],
        )


def _mark_cross_chunk_duplicates(chunks: DataFrame) -> DataFrame:
    """Return each chunk's ``symbols``, also flagging rows that duplicate a row in an earlier chunk."""
    digests_expr = "zip_with(roles, texts, (role, text) -> unhex(sha2(to_json(struct(conv_id, role, text)), 256)))"
    exploded_df = chunks.selectExpr(
        "struct(conv_id) AS conv",
        "position",
        f"posexplode(arrays_zip({digests_expr}, split(symbols, ''))) AS (i, row)",
    ).selectExpr("conv", "position", "i", "row.`0` AS digest", "row.`1` AS symbol")
    digest_ranges_df = exploded_df.groupBy("digest").agg(
        *to_columns("min(position) AS earliest", "max(position) AS latest")
    )
    symbol_expr = f"IF(position > earliest AND symbol <> '{BLANK}', '{DUPLICATE}', symbol) AS symbol"
    return (
        skew_safe_join(
            exploded_df,
            stored(digest_ranges_df.where("earliest < latest").drop("latest")),
            ["digest"],
            "left",
        )
        .groupBy("conv", "position")
        .agg(
            expr(
                f"array_join(sort_array(collect_list(struct(i, {symbol_expr}))).symbol, '') AS symbols"
            )
        )
    )


def _resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Compute the exact cost ``vector`` after each chunk, its start ``state``, and whether it is last (``closes``)."""
    numbered_df = with_row_number(chunks, ["conv"], "chunk_no", "position")
    costs_df = _propagate_outcomes(
        _add_boundary_outcomes(numbered_df), source=1, outermost=TERMINAL_COST_VECTOR
    )
    costs_df = costs_df.withColumnsRenamed(
        {"handed": "vector", "is_outermost": "closes"}
    )

    def compute_transitions(
        solver: RoleSequenceSolver, symbols: str, vector: int
    ) -> dict[int, int]:
        return {state: solver.trace(symbols, state, vector)[1] for state in STATES}

    transitions_df = stored(
        costs_df.withColumn(
            "outcomes",
            _apply_chunk_solver(
                compute_transitions, "map<int, int>", "symbols", "vector"
            ),
        )
    )
    states_df = _propagate_outcomes(transitions_df, source=-1, outermost=START)
    return states_df.selectExpr(
        "position", "symbols", "handed AS state", "vector", "closes"
    )


def _add_boundary_outcomes(chunks: DataFrame) -> DataFrame:
    """Add ``outcomes``, a map from each cost vector that could follow a chunk to the resulting vector before it.

    Only distinct vectors are collected to the driver. Insertions keep the costs of any two states within a few
    units of each other, so there are at most a few dozen vectors, which also bounds the number of passes.
    """

    def rerun_chunk(
        vectors: list[int],
        solver: RoleSequenceSolver,
        symbols: str,
        baseline_vectors: list[int],
    ) -> dict[int, int]:
        return {
            vector: solver.rerun(symbols, vector, baseline_vectors)
            for vector in vectors
        }

    first_pass_df = chunks.withColumn(
        "trail",
        _apply_chunk_solver(
            RoleSequenceSolver.trail, "array<int>", "symbols", lit(TERMINAL_COST_VECTOR)
        ),
    )
    chunks = stored(
        first_pass_df.selectExpr(
            "*", f"map({TERMINAL_COST_VECTOR}, trail[0]) AS outcomes"
        )
    )
    seen_vectors = {TERMINAL_COST_VECTOR}
    while True:
        boundary_vectors = (
            chunks.where("chunk_no > 1")
            .selectExpr("explode(map_values(outcomes))")
            .distinct()
            .collect()
        )
        if not (
            new_vectors := sorted(
                {vector for (vector,) in boundary_vectors} - seen_vectors
            )
        ):
            return chunks.drop("trail")
        new_outcomes = _apply_chunk_solver(
            partial(rerun_chunk, new_vectors), "map<int, int>", "symbols", "trail"
        )
        chunks = stored(
            chunks.withColumn("outcomes", map_concat("outcomes", new_outcomes))
        )
        seen_vectors = {*seen_vectors, *new_vectors}


def _propagate_outcomes(chunks: DataFrame, source: int, outermost: int) -> DataFrame:
    """Replace ``outcomes`` with ``handed``, the value received from the next (``source`` 1) or previous (-1) chunk.

    A converged chunk has the same outcome for every input. The rest are resolved by pointer jumping: each pass
    composes their outcomes with those of a chunk twice as far away, so the number of passes is logarithmic
    in the chunk count even for a conversation that never converges.
    """

    def join_neighbor(df: DataFrame, distance: int) -> DataFrame:
        neighbors_df = df.selectExpr(
            "conv", f"chunk_no - ({source * distance}L) AS chunk_no", "outcomes AS feed"
        )
        return df.join(neighbors_df, ["conv", "chunk_no"], "left")

    neighbor_outcomes = f"nvl(feed, map({outermost}, {outermost}))"
    composed_outcomes = expr(
        f"IF({_NOT_CONVERGED}, transform_values({neighbor_outcomes}, (given, handed) -> outcomes[handed]), outcomes)"
    )
    for iteration in itertools.count():
        if chunks.where(_NOT_CONVERGED).isEmpty():
            break
        chunks = stored(
            join_neighbor(chunks, 1 << iteration)
            .withColumn("outcomes", composed_outcomes)
            .drop("feed")
        )
    return join_neighbor(chunks, 1).selectExpr(
        "* EXCEPT (outcomes, feed)",
        f"map_values({neighbor_outcomes})[0] AS handed",
        "feed IS NULL AS is_outermost",
    )


def _apply_repairs(chunks: DataFrame) -> DataFrame:
    def build_plan(
        solver: RoleSequenceSolver,
        symbols: str,
        state: int,
        vector: int,
        is_last_chunk: bool,
    ) -> tuple:
        edits, _ = solver.trace(symbols, state, vector, is_last_chunk)
        row_numbers = itertools.count()
        source_indices = [
            None if edit_code == "I" else next(row_numbers) for edit_code, _ in edits
        ]
        keep_mask = [edit_code != "D" for edit_code, _ in edits]
        edit_codes, roles = zip(*edits, strict=True)
        return (
            "".join(edit_codes),
            list(itertools.compress(source_indices, keep_mask)),
            list(itertools.compress(roles, keep_mask)),
        )

    turn_struct = "named_struct('role', nvl(role, roles[i]), 'text', nvl(texts[i], ''))"
    edit_cost_expr = " + ".join(
        f"{cost}L * regexp_count(plan.audit, '{edit}')"
        for edit, cost in EDIT_COSTS.items()
    )
    n_kept_truncated = "size(filter(plan.sources, i -> substring(symbols, i + 1, 1) BETWEEN 'A' AND 'Z'))"
    return chunks.withColumn(
        "plan",
        _apply_chunk_solver(
            build_plan, _PLAN_SCHEMA, "symbols", "state", "vector", "closes"
        ),
    ).selectExpr(
        "conv_id",
        "position",
        "alone",
        "turns",
        f"array_join(transform(roles, role -> {_role_symbol('role')}), '') AS initials",
        f"regexp_count(symbols, '{BLANK}') AS blank",
        f"regexp_count(symbols, '{DUPLICATE}') AS duplicate",
        "regexp_count(symbols, '[A-Z]') AS truncated",
        f"{edit_cost_expr} + {TRUNCATION_COST} * {n_kept_truncated} AS cost",
        "plan.audit",
        f"zip_with(plan.sources, plan.roles, (i, role) -> {turn_struct}) AS repaired",
    )


def _apply_chunk_solver(
    solve_fn: Callable[..., object], return_ddl: str, *columns: str | Column
) -> Column:
    """Apply ``solve_fn`` as an Arrow UDF, passing it a per-task ``RoleSequenceSolver`` and each chunk's ``columns``."""
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def solve_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        solver = RoleSequenceSolver()
        for batch in batches:
            values = (column.to_pylist() for column in batch.flatten())
            yield pa.array(list(map(partial(solve_fn, solver), *values)), arrow_type)

    return solve_chunks(struct(*columns))
