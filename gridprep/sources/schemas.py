"""Declared schemas of the input tables. ``seq`` is a row's position in its sheet."""

from gridprep.functions.dates import DAY_TYPES

# Load shape weight columns, ordered by month and then by the four day types.
SHAPE_COLUMNS = tuple(
    f"{day_type.lower()}_{month:02d}"
    for month in range(1, 13)
    for day_type in DAY_TYPES
)

_CELLS_SCHEMA = "case_id bigint, sheet string, row_no bigint, col_no int, cell_text string, cell_kind string"

SCHEMAS = {
    "stages": """case_id bigint, seq bigint, stage int, start_date date, end_date date,
        n_days int, cal_year int, month_label string, n_blocks int""",
    "energy_targets": """case_id bigint, seq bigint, week_no int, month_label string,
        start_date date, end_date date, n_days int, gwh_r double, gwh_l double, gwh_ld double,
        holiday date""",
    "load_shapes": "case_id bigint, sector string, seq bigint, bus string, hour_no int, "
    + ", ".join(f"{column} double" for column in SHAPE_COLUMNS),
    "buses": "case_id bigint, seq bigint, bus_id bigint, bus string",
    "grid_lines": """case_id bigint, seq bigint, line_name string, limit_ab double,
        limit_ba double, bus_a bigint, bus_b bigint, kv double, r_ohm double, x_ohm double,
        losses boolean, n_segments int, operative boolean""",
    "plants": """case_id bigint, seq bigint, plant_id bigint, plant string, plant_type string,
        unit_cost double, efficiency double, bus_id bigint, gen_to bigint, spill_to bigint,
        future_cost boolean, stochastic boolean, weekly_stats boolean, first_week_inflow double,
        independent boolean, melt_forecast boolean, melt_vmin double, melt_vmax double,
        melt_month date, melt_associate string,
        level_ini double, level_fin double, level_min double, level_max double,
        vol_ini double, vol_fin double, vol_min double, vol_max double,
        p_min double, p_max double, spill_min double, spill_max double,
        observed_1 double, observed_2 double, observed_3 double, observed_4 double,
        week2_forecast boolean, week2_vmin double, week2_vmax double, week2_associate string""",
    "date_overrides": """case_id bigint, sheet string, seq bigint, entity string,
        start_date date, end_date date, unit_cost double, level_min double, level_max double,
        limit_ab double, limit_ba double, operative boolean, p_min double, p_max double,
        note string""",
    "block_ranges": """case_id bigint, sheet string, seq bigint, entity string, first_block int,
        last_block int, p_min double, p_max double, limit_ab double, limit_ba double,
        operative boolean""",
    "inflows": """case_id bigint, source_no int, seq bigint, plant string, scenario int,
        week_no int, q double""",
    "sheet_cells": _CELLS_SCHEMA,
    "workbook_cells": _CELLS_SCHEMA,
    "batteries": """case_id bigint, seq bigint, battery_id bigint, battery string, bus_id bigint,
        discharge_eff double, cap_min double, cap_max double, charger string, charge_eff double""",
    "curve_segments": """segment_id bigint, reservoir string, curve string, form string,
        lo double, hi double, lo_closed boolean, hi_closed boolean, x_shift double,
        x_scale double, x_power double, coef array<double>, y_min double, y_max double,
        tol double, max_steps int""",
    "reservoir_readings": """reading_id bigint, reservoir string, read_at timestamp_ntz,
        received_at timestamp_ntz, level_m double, volume_hm3 double""",
}

# Schemas of the intermediate tables that planners may edit between export steps.
RUN_SCHEMAS = {
    "reservoir_bound_runs": """case_id bigint, plant string, run_no int, first_stage int, last_stage int,
        vol_min double, vol_max double""",
    "line_outage_runs": """case_id bigint, line_name string, run_no int, first_block int, last_block int,
        limit_ab double, limit_ba double, operative boolean""",
}
