"""Source sheets and column mappings for the typed input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from gridprep.functions.dates import WEEKS_PER_YEAR
from gridprep.plans.inflows.series import (
    N_EARLY_STAGES,
    FIRST_YEAR,
    HISTORY,
    SECOND_YEAR,
)
from gridprep.plans.sheets.registry import BATTERIES, SheetLayout
from gridprep.sources.schemas import SHAPE_COLUMNS


class Header(NamedTuple):
    """A column reference by header text; ``occurrence`` (1-based) selects among duplicate headers."""

    text: str
    occurrence: int = 1


@dataclass(frozen=True)
class MainSheet:
    """A mapping from a source sheet to ``table``, with ``constants`` added as literal columns.

    Each entry in ``columns`` is located by its header or by its zero-based position in the layout.
    Sheet columns whose indices are in ``skipped`` are ignored.
    """

    table: str
    layout: SheetLayout
    columns: Mapping[str, Header | int]
    constants: Mapping[str, object] = field(default_factory=dict)
    skipped: tuple[int, ...] = ()


def _columns_by_header(**headers: str) -> dict[str, Header]:
    return {column: Header(text) for column, text in headers.items()}


def _columns_by_position(columns: str) -> dict[str, int]:
    return {column: position for position, column in enumerate(columns.split())}


# Header names and column order in the planning workbook.
_PERIOD_COLUMNS = _columns_by_header(
    month_label="Mes", start_date="Inicial", end_date="Final"
)
_STAGE_COLUMNS = _PERIOD_COLUMNS | _columns_by_header(
    stage="Etapa", n_days="Nº Días", cal_year="Año", n_blocks="Nº Bloques"
)
_TARGET_COLUMNS = _PERIOD_COLUMNS | _columns_by_header(
    week_no="Semana", n_days="Nº días", holiday="Festivos"
)
_SECTOR_GWH_COLUMNS = {
    "gwh_r": Header("GWh", 1),
    "gwh_l": Header("GWh", 2),
    "gwh_ld": Header("GWh", 3),
}
_SECTOR_BUS_HEADERS = {"R": "RESIDENCIAL", "L": "LIBRE", "LD": "LIBRE DISTRIBUCION"}
_WEIGHT_COLUMNS = {
    column: Header(column[:2].upper(), int(column[3:])) for column in SHAPE_COLUMNS
}
_LINE_COLUMNS = _columns_by_header(
    line_name="Nombre A->B",
    limit_ab="A->B",
    limit_ba="B->A",
    bus_a="Barra A",
    bus_b="Barra B",
    kv="V [kV]",
    r_ohm="R[ohm]",
    x_ohm="X[ohm]",
    losses="Pérdidas",
    n_segments="Nº de Tramos",
    operative="Operativa",
)
_PLANT_COLUMNS = _columns_by_position(
    """plant_id plant plant_type unit_cost efficiency bus_id gen_to spill_to
    future_cost stochastic weekly_stats first_week_inflow independent
    melt_forecast melt_vmin melt_vmax melt_month melt_associate
    level_ini level_fin level_min level_max vol_ini vol_fin vol_min vol_max
    p_min p_max spill_min spill_max observed_1 observed_2 observed_3 observed_4
    week2_forecast week2_vmin week2_vmax week2_associate"""
)
_BATTERY_COLUMNS = _columns_by_header(
    battery_id="INDICE",
    battery="BATERIAS",
    bus_id="Conectada a la Barra",
    discharge_eff="Rendimiento de Descarga",
    cap_min="Mínima",
    cap_max="Máxima",
    charger="Central de Carga",
    charge_eff="Rendimiento de Carga",
)
_DATE_COLUMNS = _columns_by_header(start_date="INICIAL", end_date="FINAL")
_OVERRIDE_SHEETS = {
    "cost": (
        SheetLayout("CVariable", 4, 0, 4, alias="CV_MP"),
        _columns_by_header(
            entity="NAME", start_date="DATE1", end_date="DATE2", unit_cost="CV"
        ),
    ),
    "reservoir": (
        SheetLayout("MantEMB", 4, 0, 5),
        _DATE_COLUMNS
        | _columns_by_header(entity="EMBALSE", level_min="MÍNIMA", level_max="MÁXIMA"),
    ),
    "soft": (
        SheetLayout("MantEMBh", 4, 1, 5),
        _DATE_COLUMNS
        | _columns_by_header(
            entity="EMBALSE", level_min="COTA [msnm]", unit_cost="COSTO"
        ),
    ),
    "line": (
        SheetLayout("MantLIN", 4, 0, 6),
        _DATE_COLUMNS
        | _columns_by_header(
            entity="LÍNEA", limit_ab="A-B", limit_ba="B-A", operative="OPERATIVA"
        ),
    ),
}
_RANGE_SHEETS = {
    "plant": (
        SheetLayout("MantCEN", 3, 8, 12),
        _columns_by_position("entity first_block last_block p_min p_max"),
    ),
    "line": (
        SheetLayout("MantLIN", 4, 8, 13),
        _columns_by_position(
            "entity first_block last_block limit_ab limit_ba operative"
        ),
    ),
}

# Each flow sheet row holds one scenario for one plant, with weekly values starting in the third
# column. The first-year sheet also holds the explicit flows, with stage numbers as headers.
WEEK_COLUMNS = {f"week_{week}": 1 + week for week in range(1, WEEKS_PER_YEAR + 1)}
STAGE_COLUMNS = {
    f"stage_{stage}": Header(str(stage)) for stage in range(1, N_EARLY_STAGES + 1)
}
_FLOW_COLUMNS = _columns_by_header(plant="CENTRAL") | WEEK_COLUMNS
_FLOW_SHEETS = {
    FIRST_YEAR: (SheetLayout("Caudales_Ah1", 4, 0, 56), _FLOW_COLUMNS | STAGE_COLUMNS),
    SECOND_YEAR: (SheetLayout("Caudales_Ah2", 4, 0, 56), _FLOW_COLUMNS),
    HISTORY: (SheetLayout("Caudales_historicos", 4, 0, 56), _FLOW_COLUMNS),
}

MAIN_SHEETS = (
    MainSheet("stages", SheetLayout("Etapas", 3, 0, 16), _STAGE_COLUMNS),
    MainSheet(
        "energy_targets",
        SheetLayout("Consumo", 3, 0, 10),
        _TARGET_COLUMNS | _SECTOR_GWH_COLUMNS,
        skipped=(9,),
    ),
    *(
        MainSheet(
            "load_shapes",
            SheetLayout(f"Demanda-{sector}", 5, 0, 49),
            _columns_by_header(bus=bus_header, hour_no="HORA") | _WEIGHT_COLUMNS,
            {"sector": sector},
        )
        for sector, bus_header in _SECTOR_BUS_HEADERS.items()
    ),
    MainSheet(
        "buses",
        SheetLayout("Barras", 4, 0, 1),
        _columns_by_header(bus_id="Nº", bus="BARRA"),
    ),
    MainSheet("grid_lines", SheetLayout("Líneas", 4, 0, 13), _LINE_COLUMNS),
    MainSheet("plants", SheetLayout("Centrales", 4, 0, 44), _PLANT_COLUMNS),
    MainSheet("batteries", BATTERIES, _BATTERY_COLUMNS),
    *(
        MainSheet("date_overrides", *spec, {"sheet": sheet})
        for sheet, spec in _OVERRIDE_SHEETS.items()
    ),
    *(
        MainSheet("block_ranges", *spec, {"sheet": sheet})
        for sheet, spec in _RANGE_SHEETS.items()
    ),
    *(
        MainSheet("inflows", *spec, {"source_no": source})
        for source, spec in _FLOW_SHEETS.items()
    ),
)
