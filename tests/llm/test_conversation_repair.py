"""Test chunked conversation repair against a reference search over whole conversations. All turns are synthetic."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from gridprep.llm import conversation_repair, queries
from gridprep.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from gridprep.llm.role_paths import TERMINAL_COST_VECTOR, START, RoleSequenceSolver
from tests.llm.corpora import sort_rows
from tests.support import frame, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLE_ORDER = re.compile("(s?(ua)+)?")


def find_faults(rows: list[tuple]) -> list[str | None]:
    seen, faults = set(), []
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace or (role, text) in seen:
            faults.append("duplicate" if non_whitespace else "blank")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def reference_repair(rows: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Return the cost, audit string and turns of the minimum-cost repair.

    Uses forward dynamic programming, where the state is the first letter of the last turn's role.
    """

    def append_turn(
        repairs: dict, cost: int, edit_op: str, role: str, text: str
    ) -> list[tuple]:
        return [
            (role[:1], (total_cost + cost, audit + edit_op, [*turns, (role, text)]))
            for state, (total_cost, audit, turns) in repairs.items()
            if (state, role[:1])
            in [("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")]
        ]

    def select_best_per_state(candidates: list[tuple]) -> dict:
        return dict(sorted(candidates, key=lambda repair: repair[1][:2], reverse=True))

    def expand_with_inserts(repairs: dict) -> list[tuple]:
        candidates, frontier = list(repairs.items()), repairs
        for _ in range(2):
            frontier = select_best_per_state(
                [
                    repair
                    for role in ("user", "assistant")
                    for repair in append_turn(frontier, 2, "I", role, "")
                ]
            )
            candidates += frontier.items()
        return candidates

    repairs = {"": (0, "", [])}
    for (_, role, text), fault in zip(rows, find_faults(rows), strict=True):
        candidates, penalty = [], int(fault == "truncated")
        for state, (total_cost, audit, turns) in expand_with_inserts(repairs):
            candidates.append((state, (total_cost + 3, audit + "D", turns)))
            if fault not in ("blank", "duplicate"):
                for cost, edit_op, new_role in [
                    (0, "K", role),
                    (2, "R", "user"),
                    (2, "R", "assistant"),
                ]:
                    candidates += append_turn(
                        {state: (total_cost, audit, turns)},
                        cost + penalty,
                        edit_op,
                        new_role,
                        text,
                    )
        repairs = select_best_per_state(candidates)
    return min(
        (
            repair
            for state, repair in expand_with_inserts(repairs)
            if state in ("", "a")
        ),
        key=lambda repair: repair[:2],
    )


def reference_results(input_rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected audit rows, including digests, and the expected repaired turns."""
    conversations = defaultdict(list)
    audits = []
    repaired_turns = []
    for conv_id, turn, role, text in input_rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, rows in conversations.items():
        rows = sort_rows(rows)
        turn_numbers = {turn for turn, _, _ in rows} - {None}
        faults = find_faults(rows)
        n_missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(rows)
        )
        cost, audit, turns = reference_repair(rows)
        assert VALID_ROLE_ORDER.fullmatch("".join(role[0] for role, _ in turns))
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in turns).encode()
        ).hexdigest()
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        audits.append(
            (
                conv_id,
                n_missing_turns,
                *fault_counts,
                n_invalid_transitions,
                cost,
                audit,
                digest,
            )
        )
        repaired_turns += [
            (conv_id, turn_number, *turn) for turn_number, turn in enumerate(turns)
        ]
    return sort_rows(audits), sort_rows(repaired_turns)


def make_malformed_conversation(
    rng: random.Random, conv_id: int | None, n_rows: int
) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    edge_case_texts = [
        None,
        "",
        " \t\n",
        " ",
        "Again.",
        "Again",
        "Really?! \r\n",
        "é😀",
    ]
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [turn - 1, None]),
            rng.choice(roles),
            rng.choice(
                [
                    f"Turn {turn}.",
                    f"Turn {turn}!",
                    f"Turn {turn}",
                    rng.choice(edge_case_texts),
                ]
            ),
        )
        for turn in range(n_rows)
    ]


def test_short_conversations_get_min_cost_audit_with_lexicographic_tie_break():
    role_by_symbol = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "o": "tool",
        "b": "user",
    }
    solver = RoleSequenceSolver()
    for symbols in (
        "".join(sequence)
        for n in range(5)
        for sequence in itertools.product("suaoSUAOb", repeat=n)
    ):
        rows = [
            (
                i,
                role_by_symbol[s.lower()],
                "" if s == "b" else str(i) + "." * s.islower(),
            )
            for i, s in enumerate(symbols)
        ]
        edits, _ = solver.trace(symbols, START, TERMINAL_COST_VECTOR, closes=True)
        assert (
            "".join(edit_op for edit_op, _ in edits) == reference_repair(rows)[1]
        ), symbols


def test_cost_vector_count_is_bounded_and_rerun_stops_on_convergence():
    solver, vectors = RoleSequenceSolver(), {TERMINAL_COST_VECTOR}
    while (
        new_vectors := {
            solver.trail(symbol, vector)[0]
            for vector in vectors
            for symbol in "suaoSUAOb"
        }
        - vectors
    ):
        vectors |= new_vectors
    assert len(vectors) < 48
    symbols = "s" + "ua" * 100
    previous_vectors = solver.trail(symbols, TERMINAL_COST_VECTOR)
    for vector in vectors:
        # All but the last ten symbols are replaced, which would change the result if the rerun did not stop early.
        assert (
            solver.rerun("O" * 191 + symbols[-10:], vector, previous_vectors)
            == solver.trail(symbols, vector)[0]
        )


@pytest.mark.parametrize("chunk_rows", [1, 5, 256])
def test_repairs_match_reference_for_any_chunk_size(spark, chunk_rows):
    rng = random.Random(chunk_rows)
    conversation_sizes = {
        None: 30,
        -(2**63): 600,
        **{conv_id: rng.randint(1, 12) for conv_id in range(150)},
    }
    rows = [
        row
        for conv_id, n_rows in conversation_sizes.items()
        for row in make_malformed_conversation(rng, conv_id, n_rows)
    ]
    rows += [
        *rng.sample(rows, 40),
        (7, 3, "user", "A very long turn. " * 100_000),
        (900, None, "user", "Alone."),
    ]
    conflicting_columns = dict.fromkeys(
        ["symbols", "position", "origin", "audit", "plan", "conv", "cost"], lit("other")
    )
    repairs_df = repair_conversations(
        frame(spark, rows, TURNS_SCHEMA)
        .withColumns(conflicting_columns)
        .repartition(4),
        chunk_rows,
    )
    expected_audits, expected_turns = reference_results(rows)
    assert collect_sorted_rows(build_repair_report(repairs_df)) == [
        audit[:-1] for audit in expected_audits
    ]
    assert collect_sorted_rows(explode_repaired_turns(repairs_df)) == expected_turns


def test_non_converging_conversations_finish_in_few_passes(
    spark, monkeypatch, nothing_is_small
):
    materialized_dfs = []
    original_stored = conversation_repair.stored
    monkeypatch.setattr(
        conversation_repair,
        "stored",
        lambda df: materialized_dfs.append(df) or original_stored(df),
    )
    rows = [(1, turn, "tool", f"Result {turn}.") for turn in range(501)]
    rows += [(2, 0, "user", "Hello?")] * 500 + [(2, 1, "assistant", "Hello.")]
    repairs_df = repair_conversations(frame(spark, rows, TURNS_SCHEMA), chunk_rows=2)
    assert collect_sorted_rows(build_repair_report(repairs_df)) == [
        audit[:-1] for audit in reference_results(rows)[0]
    ]
    assert repairs_df.count() >= 500 and len(materialized_dfs) < 30


def test_audits_include_digests_and_conversations_without_turns(spark):
    rng = random.Random(3)
    rows = [
        row
        for conv_id, n_rows in enumerate([700, 5, 1, 8, 3])
        for row in make_malformed_conversation(rng, conv_id, n_rows)
    ]
    rows += [(5, 0, "user", "Hi.")] * 600 + [
        (5, 1, "assistant", "Hi."),
        (6, 0, "user", ""),
        (None, 1, "user", "Who?"),
    ]
    turns_df = frame(spark, rows, TURNS_SCHEMA)
    empty_audit = (99, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    conversations_df = turns_df.select("conv_id").union(spark.range(99, 100))
    assert collect_sorted_rows(queries.audit_repairs(turns_df, conversations_df)) == [
        *reference_results(rows)[0],
        empty_audit,
    ]


def test_empty_input(spark):
    turns_df = frame(spark, [], TURNS_SCHEMA)
    assert collect_sorted_rows(queries.audit_repairs(turns_df, turns_df)) == []
