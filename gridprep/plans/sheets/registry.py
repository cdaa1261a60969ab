"""Registry of known workbook table layouts. Row and column indices are zero-based."""

from dataclasses import dataclass

NO_HEADER = -1


@dataclass(frozen=True)
class SheetLayout:
    """A table's sheet, header row and column span, and the names of its leftmost columns.

    ``alias`` is a fallback sheet name, used only when a workbook has no sheet called ``name``.
    """

    name: str
    header_row: int
    first_col: int
    last_col: int
    fields: str = ""
    alias: str | None = None

    @property
    def sheet_names(self) -> tuple[str, ...]:
        return (self.name, self.alias) if self.alias else (self.name,)

    @property
    def width(self) -> int:
        return self.last_col - self.first_col + 1


SETTINGS = SheetLayout("Hidrología", 0, 1, 3, "label remark value")
FLAGS = SheetLayout("Datos", NO_HEADER, 16, 17, "label value")
PROJECTS = SheetLayout("Proyectos", 3, 0, 4, "start_time end_time bus mw")
BATTERIES = SheetLayout(
    "Baterias",
    5,
    0,
    10,
    "battery_id battery bus_id discharge_eff cap_min cap_max charger charge_eff",
)
EXTRACTIONS = SheetLayout("Extracciones", 0, 0, 2, "plant max_flow downstream")
SPILLS = SheetLayout("Rebalse", 0, 0, 2, "plant volume spill_cost")
EFFICIENCY = SheetLayout(
    "Rendimiento", 0, 0, 5, "plant mean_eff volume slope intercept scale_factor"
)
SEEPAGE = SheetLayout(
    "Filtraciones",
    0,
    0,
    7,
    "plant downstream mean_seepage n_segments segment_no volume slope intercept",
)
POWER_CURVES = SheetLayout(
    "CENPMAX", 0, 0, 6, "plant reservoir n_segments volume slope intercept"
)
RENEWABLES = SheetLayout("ERNC(6)", 4, 0, 9, "plant stage least_mwh most_mwh")
CORRECTIONS = SheetLayout("Ajustes", 0, 0, 4, "target name block action amount")
AGREEMENT_A = SheetLayout("ConvenioA", 3, 2, 16)
AGREEMENT_B = SheetLayout("ConvenioB", 3, 2, 16)

# Outage sheets keyed by short name. Later entries take precedence over earlier ones.
OUTAGE_SHEETS = {
    "initial": SheetLayout("C.Iniciales(1)", 4, 1, 5),
    "fuel": SheetLayout("Disp. Combustibles(2)", 4, 1, 5, alias="Disp.Combust.(2)"),
    "limit": SheetLayout("Limitaciones(3)", 4, 1, 5),
    "works": SheetLayout("Plan de Obras(5)", 4, 1, 5),
    "major": SheetLayout("Mantenimiento Mayor(4)", 4, 1, 5, alias="Mant.Mayor(4)"),
}

OUTAGE_RANKS = {sheet: rank for rank, sheet in enumerate(OUTAGE_SHEETS, start=1)}

REGISTRY = (
    SETTINGS,
    FLAGS,
    PROJECTS,
    BATTERIES,
    EXTRACTIONS,
    SPILLS,
    EFFICIENCY,
    SEEPAGE,
    POWER_CURVES,
    RENEWABLES,
    CORRECTIONS,
    AGREEMENT_A,
    AGREEMENT_B,
    *OUTAGE_SHEETS.values(),
)
