"""Network topology derived from the catalogs: river cascades and grid islands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, collect_list, expr, when

from gridprep.operators.chains import follow_chains
from gridprep.operators.components import connected_components
from gridprep.operators.joins import SaltPlan, lookup_join
from gridprep.operators.ordering import get_first_per_group
from gridprep.plans.catalogs.entities import IS_HYDRO, get_complete_lines
from gridprep.sources.workspace import materialize


def trace_river_cascades(plants: DataFrame) -> DataFrame:
    """Return each hydro plant's last downstream plant and its cascade's total efficiency in MW per m3/s."""
    hydro_plants = get_first_per_group(
        plants.filter(IS_HYDRO).select(
            "case_id", "plant_id", "seq", "gen_to", "efficiency"
        ),
        ["case_id", "plant_id"],
    )
    successors = hydro_plants.filter("plant_id <> 0").selectExpr(
        "case_id", "plant_id AS gen_to", "plant_id AS successor"
    )
    nodes = lookup_join(
        hydro_plants, successors, ["case_id", "gen_to"], "left"
    ).selectExpr(
        "case_id", "plant_id AS node", "successor", "nvl(efficiency, 0) AS weight"
    )
    outlet_flags = hydro_plants.selectExpr(
        "case_id", "plant_id AS last", "nvl(gen_to, 0) = 0 AS is_outlet"
    )
    return lookup_join(
        follow_chains(nodes), outlet_flags, ["case_id", "last"]
    ).selectExpr(
        "case_id",
        "node AS plant_id",
        "last AS last_plant_id",
        "int(length) AS n_plants",
        "total AS total_efficiency",
        "CASE WHEN loops THEN 'loop' WHEN is_outlet THEN 'outlet' ELSE 'dangling' END AS ending",
    )


def grid_islands(
    buses: DataFrame,
    grid_lines: DataFrame,
    line_stages: DataFrame,
    calendar: DataFrame,
    salt_plan: SaltPlan,
) -> DataFrame:
    """Return each bus's island (its connected component over operative lines) in every stage.

    The components of the always-operative lines, called *cores*, are computed once per case. Only
    lines that change status and link different cores are then processed per stage.
    """
    bus_ids = buses.dropna().select("case_id", "bus_id").distinct()
    lines = get_complete_lines(grid_lines).selectExpr(
        "case_id", "line_name", "bus_a AS a", "bus_b AS b", "operative"
    )
    for endpoint in "ab":
        lines = lookup_join(
            lines, bus_ids.toDF("case_id", endpoint), ["case_id", endpoint], "left_semi"
        )
    line_keys = ["case_id", "line_name"]
    statuses = line_stages.groupBy(*line_keys).agg(
        bool_and("operative").alias("always"),
        collect_list(when(col("operative"), col("stage"))).alias("stages"),
    )
    lines = materialize(
        lines.join(statuses, line_keys, "left").withColumn(
            "always", coalesce("always", "operative")
        )
    )

    static_edges = (
        lines.filter("always")
        .select("case_id", "a", "b")
        .union(bus_ids.select("*", "bus_id"))
    )
    cores = materialize(
        connected_components(static_edges, ["case_id"]).withColumnRenamed(
            "lowest", "core"
        )
    )
    bus_islands = lookup_join(
        cores,
        _merge_linked_cores(lines.filter("NOT always"), cores),
        ["case_id", "core"],
        "left",
    )
    return salt_plan.fan_out(
        bus_islands, calendar.select("case_id", "stage"), "node"
    ).selectExpr(
        "case_id",
        "stage",
        "node AS bus_id",
        "nvl(islands[stage].lowest, core) AS island_id",
        "nvl(islands[stage].n_buses, size) AS island_size",
    )


def _merge_linked_cores(switching_lines: DataFrame, cores: DataFrame) -> DataFrame:
    """Build each core's ``islands`` map, keyed by the stages where a switching line links it to another core."""
    for endpoint in "ab":
        endpoint_cores = cores.selectExpr("case_id", f"node AS {endpoint}", "core")
        switching_lines = (
            lookup_join(switching_lines, endpoint_cores, ["case_id", endpoint])
            .drop(endpoint)
            .withColumnRenamed("core", endpoint)
        )
    core_edges = switching_lines.filter("a <> b").selectExpr(
        "case_id", "explode(stages) AS stage", "a", "b"
    )
    core_sizes = cores.filter("node = core").select("case_id", "node", "size")
    linked_cores = (
        connected_components(core_edges, ["case_id", "stage"])
        .drop("size")
        .join(core_sizes, ["case_id", "node"])
    )
    island_keys = ["case_id", "stage", "lowest"]
    return (
        lookup_join(
            linked_cores,
            linked_cores.groupBy(*island_keys).agg(F.sum("size").alias("n_buses")),
            island_keys,
        )
        .groupBy("case_id", col("node").alias("core"))
        .agg(
            expr(
                "map_from_entries(collect_list(struct(stage, struct(lowest, n_buses)))) AS islands"
            )
        )
    )
