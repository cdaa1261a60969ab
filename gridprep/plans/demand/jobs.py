"""Entry points for demand jobs."""

from pyspark.sql import DataFrame, SparkSession

from gridprep.plans.demand import blocks, model, profiles, shapes
from gridprep.plans.study import Study
from gridprep.sources.output import JobOutput


def long_load_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the three wide load-shape sheets into one long table with a weight column per sector."""
    shape_rows = shapes.shape_rows(Study(spark, folder).load_shapes)
    return shapes.build_long_load_shapes(shapes.get_bus_shapes(shape_rows))


def hourly_bus_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly MW per bus by scaling the load shapes to each period's energy target."""
    study = Study(spark, folder)
    salt_plan = study.lanes(study.load_shapes)
    salted_shapes = shapes.get_bus_shapes(
        shapes.shape_rows(study.load_shapes, salt_plan)
    )
    return model.compute_hourly_bus_demand(
        model.load_model(salted_shapes, study.energy_targets, salt_plan)
    )


def block_demand(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Compute mean MW per bus and block, including project loads.

    The result is upserted by case into the ``block_demand`` table. Rejected cases are
    reported and their existing rows are deleted.
    """
    study = Study(spark, folder)
    output = JobOutput(spark, out_dir)
    output.report("rejected_cases", study.rejected_cases)
    return output.replace_cases("block_demand", study.block_demand, study.stage_sheet)


def patched_block_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return block demand before and after the planners' corrections."""
    study = Study(spark, folder)
    corrected = blocks.apply_corrections(study.bus_block_mw, study.cells)
    return corrected.select("case_id", "bus", "block", "mw_before", "mw", "n_patches")


def system_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total demand across all buses for each hour of each stage."""
    study = Study(spark, folder)
    return model.system_demand(study.load_model, study.calendar)


def shortage_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each unserved-energy unit's power limits per block from its share of the bus's demand."""
    return Study(spark, folder).shortage_limits.drop("seq", "lane")


def load_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak, mean and 5th, 50th and 95th percentiles of hourly demand per bus and year."""
    return profiles.load_duration_quantiles(Study(spark, folder).load_model)
