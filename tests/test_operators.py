"""Test the generic DataFrame operators against brute-force implementations and under data skew."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from gridprep.operators import ordering, overlay
from gridprep.operators.chains import follow_chains
from gridprep.operators.components import connected_components
from gridprep.operators.joins import lookup_join, plan_salting, salted_join
from gridprep.operators.ranges import split_ranges
from gridprep.operators.runs import find_anchored_runs, filter_with_placeholder
from tests.support import frame, collect_sorted_rows, session_settings


@pytest.fixture(scope="module")
def sheet():
    """Return ordered rows for two groups, with sparse sequence numbers that leave some chunks empty."""
    rng = random.Random(1)
    positions = sorted(rng.sample(range(-(2**21), 2**21), 300))
    return [
        (rng.choice("ab"), seq, rng.choice([None, None, None, 1, 2, 3]))
        for seq in positions
    ]


def test_row_number_and_forward_fill_continue_across_chunks(spark, sheet):
    counts = defaultdict(int)
    last_values = {}
    expected = []
    for group, seq, value in sheet:
        counts[group] += 1
        last_values[group] = value or last_values.get(group)
        expected.append((group, seq, last_values[group], counts[group]))
    df = frame(spark, sheet[::-1], "g string, seq bigint, v int")
    result_df = ordering.with_row_number(
        ordering.forward_fill(df, ["g"], "v"), ["g"], "n"
    )
    assert collect_sorted_rows(result_df, "g", "seq", "v", "n") == sorted(expected)


def test_pass_number_continues_across_chunks(spark, sheet):
    non_null_rows = [row for row in sheet if row[2]]
    pass_numbers = defaultdict(lambda: 1)
    previous_values = {}
    expected = []
    for group, seq, value in non_null_rows:
        pass_numbers[group] += value <= previous_values.get(group, 0)
        previous_values[group] = value
        expected.append((seq, pass_numbers[group]))
    result_df = ordering.with_pass_number(
        frame(spark, non_null_rows, "g string, seq bigint, v int"), ["g"], "v", "n"
    )
    assert collect_sorted_rows(result_df, "seq", "n") == expected


def test_row_number_supports_arbitrary_sort_keys_across_partitions(spark):
    names_df = spark.range(5000).selectExpr("id % 2 AS g", "md5(string(id)) AS name")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        positioned_df = ordering.with_position(names_df, ["g", "name"], ["g", "name"])
    numbered_rows = collect_sorted_rows(
        ordering.with_row_number(positioned_df, ["g"], "n", "position"),
        "g",
        "name",
        "n",
    )
    assert [n for _, _, n in numbered_rows] == 2 * list(range(1, 2501))


def test_fan_out_spreads_skewed_case_across_partitions(spark):
    plants_df = spark.range(20_000).selectExpr(
        "IF(id % 2 = 0, 5000000001, id % 4000) AS case_id", "id"
    )
    stages_df = (
        plants_df.select("case_id")
        .distinct()
        .selectExpr("*", "explode(sequence(1, 3)) AS stage")
    )
    salt_plan = plan_salting(plants_df, stages_df)
    assert (salt_plan.n_partitions, collect_sorted_rows(salt_plan.splits)) == (
        8,
        [(5000000001, 64)],
    )
    joined_df = salt_plan.fan_out(plants_df, stages_df, "id")
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 60_000
    assert max(partition_sizes) < 0.25 * 60_000


def test_salting_is_based_on_output_size_not_entity_count(spark):
    plants_df = spark.range(1000).selectExpr("id AS case_id")
    stages_df = plants_df.selectExpr(
        "*", "explode(sequence(1, IF(case_id = 7, 333, 1))) AS stage"
    )
    assert collect_sorted_rows(plan_salting(plants_df, stages_df).splits) == [(7, 32)]
    assert (
        plan_salting(plants_df.limit(0), stages_df)
        .fan_out(plants_df, stages_df, "case_id")
        .count()
        == 1332
    )


def test_salted_join_spreads_hot_key_and_preserves_rows(spark):
    df = spark.range(60_000).selectExpr("IF(id % 3 = 0, 'hot', string(id)) AS k", "id")
    lookup_df = df.filter("id % 2 = 0").groupBy("k").count()
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_join(df, lookup_df, ["k"], "left")
        assert (
            max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
            < 0.2 * 60_000
        )
        assert (
            joined_df.toArrow()
            .sort_by("id")
            .equals(df.join(lookup_df, "k", "left").toArrow().sort_by("id"))
        )
        assert salted_join(df.limit(0), lookup_df, ["k"]).isEmpty()


def test_lookup_join_allows_aqe_skew_join_with_aggregated_table(spark, capsys):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id % 999) AS k", "md5(string(id)) AS v"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_settings):
        joined_df = lookup_join(df, df.groupBy("k").count(), ["k"], "left")
        assert len(joined_df.collect()) == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_date_range_overlay_matches_sequential_overwrite(spark):
    rng = random.Random(2)
    base_date = date(1969, 10, 1)
    ranges = [
        (
            1,
            rng.choice("ab"),
            rng.randint(1, 2),
            seq,
            start,
            start + timedelta(rng.choice([-1, 0, 5, 70])),
        )
        for seq in range(150)
        for start in [base_date + timedelta(rng.randrange(0, 400, 5))]
    ]
    horizon_ranges = [
        (1, base_date + timedelta(a), base_date + timedelta(b))
        for a, b in ((10, 200), (190, 220), (300, 300))
    ]
    expected = {}
    for _, entity, _, seq, start, end in sorted(ranges, key=lambda row: row[2:4]):
        for day in (start + timedelta(n) for n in range((end - start).days + 1)):
            if any(first <= day <= last for _, first, last in horizon_ranges):
                expected[entity, day] = seq
    ranges_df = frame(
        spark,
        ranges,
        "case_id long, entity string, layer int, seq long, start_date date, end_date date",
    )
    horizon_df = overlay.build_distinct_day_bitmaps(
        frame(spark, horizon_ranges, "case_id long, a date, b date"), "a", "b"
    )
    days_df = overlay.each_day(
        overlay.resolve_effective_days(
            ranges_df, horizon_df, plan_salting(ranges_df, horizon_df)
        )
    )
    assert collect_sorted_rows(days_df, "entity", "cal_date", "seq") == sorted(
        (*key, seq) for key, seq in expected.items()
    )


def test_range_join_only_matches_nearby_stages(spark):
    date_exprs = (
        "date_from_unix_date(int(7 * id)) AS a",
        "date_from_unix_date(int(7 * id + 6)) AS b",
    )
    horizon_df = overlay.build_day_bitmaps(
        spark.range(2000).selectExpr("1L AS case_id", "id AS stage", *date_exprs),
        "a",
        "b",
        ["stage"],
    )
    ranges_df = frame(
        spark,
        [(1, 1, 700, 710), (1, 2, -90, -1), (1, 3, 99_000, 99_001)],
        "case_id long, seq long, x int, y int",
    )
    joined_df = overlay.join_horizon_bitmaps(
        ranges_df, "x", "y", horizon_df, plan_salting(ranges_df, horizon_df)
    )
    assert collect_sorted_rows(joined_df, "seq", "stage") == [
        (1, stage) for stage in range(97, 107)
    ]


def test_block_range_overlay_matches_sequential_overwrite(spark):
    rng = random.Random(5)
    ranges = [
        (
            rng.randrange(2),
            seq,
            start := rng.randint(-70, 300),
            start + rng.randint(-1, 80),
        )
        for seq in range(25)
    ]
    ranges += [(1, 99, 2**31 - 3, 2**31 - 1), (0, 98, 3000, 9000)]
    expected, base_blocks = {}, set()
    for layer, seq, first, last in sorted(ranges):
        expected |= dict.fromkeys(range(first, last + 1), seq)
        base_blocks |= set(expected) if layer == 0 else set()
    ranges_df = frame(
        spark, ranges, "layer int, seq long, first_block int, last_block int"
    )
    keyed_df = ranges_df.selectExpr(
        "*", "1L AS case_id", "'a' AS entity", "seq AS value"
    )
    bitmaps_df = overlay.resolve_effective_blocks(keyed_df, ["value"])
    assert collect_sorted_rows(
        overlay.explode_block_bitmaps(bitmaps_df), "block", "value"
    ) == sorted(expected.items())
    base_layer_df = bitmaps_df.withColumn(
        "days", bitmaps_df.days.bitwiseAND(bitmaps_df.base)
    )
    assert collect_sorted_rows(
        overlay.explode_block_bitmaps(base_layer_df), "block"
    ) == [(block,) for block in sorted(base_blocks)]


def test_split_ranges_covers_each_range_exactly(spark):
    ranges = [
        (1, -7, 9),
        (2, 4, 3),
        (3, 8, 8),
        (4, 2**31 - 6, 2**31 - 1),
        (5, -(2**31), 1 - 2**31),
        (6, None, 1),
    ]
    assert collect_sorted_rows(
        split_ranges(frame(spark, ranges, "n int, a int, b int"), "a", "b", length=5)
    ) == [
        *((1, -7, -6), (1, -5, -1), (1, 0, 4), (1, 5, 9), (3, 8, 8)),
        *(
            (4, 2**31 - 6, 2**31 - 4),
            (4, 2**31 - 3, 2**31 - 1),
            (5, -(2**31), 1 - 2**31),
        ),
    ]


def test_runs_are_anchored_on_their_first_row(spark):
    limits = [
        (9.0, False),
        (10.0, True),
        (10.03, False),
        (10.06, True),
        (10.09, True),
        (None, True),
        (9.0, False),
    ]
    series_df = frame(
        spark,
        [(1, n, *row) for n, row in enumerate(limits)],
        "k int, n int, v double, on_ boolean",
    )
    runs_df = find_anchored_runs(
        series_df,
        ["k"],
        "n",
        lambda first, row: f"abs({first}.v - {row}.v) < 0.05",
        "on_",
    )
    assert collect_sorted_rows(runs_df, "run_no", "first.n", "last.n") == [
        (1, 1, 2),
        (2, 3, 4),
        (3, 5, 5),
    ]


def test_fully_filtered_series_keeps_placeholder_row(spark):
    series_df = frame(
        spark, [(1, 1, 5), (1, 2, 0), (2, 1, 0), (2, 2, None)], "k int, n int, v int"
    )
    assert collect_sorted_rows(
        filter_with_placeholder(series_df, ["k"], "n", ["v"], "v > 0")
    ) == [(1, 1, 5), (2, 0, None)]


@pytest.mark.parametrize(
    "task_edges", [10_000, 8], ids=["in one batch", "across batches"]
)
def test_connected_components_match_brute_force(spark, task_edges):
    rng = random.Random(3)
    edges = [(0, node, node + 1) for node in range(40)] + [
        (1, 2**60, 2**60 + 1),
        (1, -5, -5),
    ]
    edges += [(2, rng.randrange(80), rng.randrange(80)) for _ in range(60)]
    components = {}
    for graph_id, src, dst in edges:
        merged = components.get((graph_id, src), {src}) | components.get(
            (graph_id, dst), {dst}
        )
        components.update({(graph_id, node): merged for node in merged})
    result_df = connected_components(
        frame(spark, edges, "g int, a bigint, b bigint"), ["g"], task_edges
    )
    expected = sorted(
        (*node, min(component), len(component))
        for node, component in components.items()
    )
    assert collect_sorted_rows(result_df, "g", "node", "lowest", "size") == expected


def test_follow_chains_matches_sequential_traversal(spark):
    rng = random.Random(4)
    successors = {(1, n): n + 1 for n in range(300)} | {(1, 300): None}
    successors |= {(2, n): n + 1 for n in range(60)} | {(2, 60): 23, (2, 70): 70}
    successors |= {(3, n): rng.choice([None, *range(80)]) for n in range(80)}
    expected = []
    for case_id, node in successors:
        visited = [node]
        while (next_node := successors[case_id, visited[-1]]) not in (None, *visited):
            visited.append(next_node)
        expected.append(
            (
                case_id,
                node,
                visited[-1],
                len(visited),
                sum(visited),
                next_node is not None,
            )
        )
    nodes = [
        (*node, successor, float(node[1])) for node, successor in successors.items()
    ]
    chains_df = follow_chains(
        frame(spark, nodes, "case_id long, node long, successor long, weight double")
    )
    assert collect_sorted_rows(chains_df) == sorted(expected)
