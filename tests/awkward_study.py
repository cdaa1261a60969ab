"""A small synthetic study that covers the dirty data and edge cases allowed in the input tables.

Cases start in every month. Any value may be null or NaN, names collide or are misspelled, ranges
overlap or are inverted, and ``seq`` gaps are large enough to span multiple ordering chunks.
"""

import itertools
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

from gridprep.functions.dates import MONTH_LABELS
from gridprep.plans.sheets import registry
from gridprep.sources.schemas import SHAPE_COLUMNS
from tests.support import write_study

BUSES = ("Norte", "norte", "Norte ", "Ñuble", "O'Higgins", "Sur")
RESERVOIRS = ("LAGO", " Lago", "Pozo", "Seco")
RIVERS = (*RESERVOIRS, "Río-1", "Estero")
THERMALS = ("A-1", "AB", "a_1", "A1", "ab", "_x", "-x", "9 junk", "Ñandú", " AB ")
UNITS = ("F_1", "F_2", "F_3", "F_4", "F_14", "F")
LINES = ("N->S", "n->s", "N->E", "E->S", "Loop", "S->W")
MALFORMED_VALUES = (
    "#N/A",
    "12,5",
    "",
    "  ",
    " NaN ",
    "nan",
    None,
    "1e999",
    "Infinity",
    "1d",
    "0x10",
    "4\n",
    "3e10",
)

REJECTED_CASE = 13
BLOCKLESS_CASE = 14
STAGELESS_CASE = 15
BARE_CASE = -16

_NON_NULL_COLUMNS = {"case_id", "seq", "sheet", "sector"}


def write_edge_case_study(folder: Path, seed: int = 0) -> str:
    """Generate the study's tables and write them in random row order."""
    builder = _StudyBuilder(random.Random(seed))
    builder.add_curves_and_readings()
    for case_id in range(1, 16):
        builder.add_case(case_id)
    builder.case_id = BARE_CASE
    builder.add_stages()
    for rows in builder.tables.values():
        builder.rng.shuffle(rows)
    return write_study(folder, **builder.tables)


class _StudyBuilder:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.tables = defaultdict(list)
        self.case_id = 0
        self.seq = 0
        self.start = date(2023, 1, 1)

    def pick(self, *choices):
        return self.rng.choice(choices)

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability

    def amount(self, low: float, high: float) -> float:
        return round(self.rng.uniform(low, high), self.pick(0, 2, 3))

    def day(self) -> date:
        return self.start + timedelta(self.rng.randint(-20, 200))

    def add(self, table: str, dirt: float = 0.05, **values) -> None:
        self.seq += self.pick(1, 1, 1, 30_000)
        row = {"case_id": self.case_id, "seq": self.seq, **values}
        for name, value in row.items():
            if name not in _NON_NULL_COLUMNS and self.chance(dirt):
                row[name] = (
                    float("nan")
                    if isinstance(value, float) and self.chance(0.5)
                    else None
                )
        self.tables[table].append(row)

    def add_case(self, case_id: int) -> None:
        self.case_id, self.seq = case_id, -100_000
        self.start = date(2023 + case_id % 2, case_id % 12 + 1, self.pick(1, 1, 9, 24))
        if case_id != STAGELESS_CASE:
            self.add_stages()
        self.add_demand()
        self.add_catalogs()
        self.add_overrides()
        self.add_inflows()
        self.add_sheets()

    def add_stages(self) -> None:
        start = self.start
        if self.case_id == REJECTED_CASE:
            self.add("stages", dirt=0, stage=1, start_date=start, n_days=7, n_blocks=4)
        for stage in range(1, self.pick(2, 4, 12, 12, 16)):
            n_days = (
                self.pick(7, 8, 15)
                if stage < 6
                else self.pick(0, 1, 8, 30, 31, 31, 140)
            )
            n_blocks = None if self.case_id == BLOCKLESS_CASE else self.pick(3, 5, 10)
            self.add(
                "stages",
                dirt=0.02 if stage > 1 else 0,
                stage=stage,
                start_date=start,
                end_date=start + timedelta(n_days - self.pick(1, 1, 1, 0)),
                n_days=n_days,
                month_label=(
                    MONTH_LABELS[start.month - 4]
                    if self.chance(0.8)
                    else self.pick("abr", "Abr")
                ),
                n_blocks=n_blocks,
            )
            start += timedelta(
                n_days + (0 if self.chance(0.8) else self.pick(-3, 5, -400, 250))
            )

    def add_demand(self) -> None:
        start = self.start - timedelta(3)
        for _ in range(14):
            n_days = self.pick(0, 7, 7, 8, 20)
            self.add(
                "energy_targets",
                month_label="Ene",
                start_date=start,
                n_days=n_days,
                holiday=self.start + timedelta(self.rng.randint(0, 20)),
                **{
                    f"gwh_{sector}": self.pick(0.0, self.amount(1, 90), 67.2)
                    for sector in ("r", "l", "ld")
                },
            )
            start += timedelta(self.pick(n_days, n_days, n_days, 0, 5, 30))
        for sector in ("R", "L", "LD", "r")[self.case_id == 5 :]:
            self.add("load_shapes", sector=sector, hour_no=1, lu_01=1.0)
            for bus in self.rng.choices(BUSES, k=4):
                for position, hour in enumerate(
                    self.rng.choices(range(26), k=self.pick(2, 20))
                ):
                    weights = {column: self.amount(0, 3) for column in SHAPE_COLUMNS}
                    name = self.pick(None, " ", "") if position else bus
                    self.add(
                        "load_shapes", sector=sector, bus=name, hour_no=hour, **weights
                    )

    def add_catalogs(self) -> None:
        for bus in self.rng.choices((*BUSES, "Idle"), k=9):
            self.add("buses", bus_id=self.rng.randint(0, 7), bus=bus)
        for name in self.rng.choices(LINES, k=9):
            endpoints = {
                "bus_a": self.rng.randint(0, 8),
                "bus_b": self.rng.randint(0, 8),
            }
            electrical_params = {
                "kv": 220.0,
                "r_ohm": 1.0005,
                "x_ohm": -0.0004,
                "losses": True,
                "n_segments": 3,
            }
            self.add(
                "grid_lines",
                dirt=0.02,
                line_name=name,
                **endpoints,
                **electrical_params,
                **self.line_values(),
            )
        types_by_group = {
            RESERVOIRS: "EEEA",
            RIVERS: "SRPMX",
            THERMALS: ("T", "T", "BAT", "T ", "X"),
            UNITS: "F",
        }
        plants = [
            (name, self.pick(*types))
            for names, types in types_by_group.items()
            for name in names
        ]
        for name, plant_type in self.rng.choices(plants, k=36):
            self.add("plants", plant=name, plant_type=plant_type, **self.plant_values())

    def plant_values(self) -> dict:
        values = {
            name: self.rng.randint(0, 11) for name in ("plant_id", "gen_to", "spill_to")
        }
        values |= {"bus_id": self.rng.randint(-1, 8), "melt_month": self.day()}
        values |= {
            "unit_cost": self.pick(10.0, 45.25),
            "efficiency": self.pick(1.2345, 0.9, -0.0001),
        }
        for name in ("future_cost", "stochastic", "weekly_stats", "independent"):
            values[name] = self.chance(0.8)
        for name in ("first_week_inflow", "p_min", "p_max", "spill_min", "spill_max"):
            values[name] = self.amount(-5, 300)
        for index, suffix in enumerate(("ini", "fin", "min", "max"), start=1):
            values[f"observed_{index}"] = self.amount(-5, 60)
            values[f"level_{suffix}"] = self.level()
            values[f"vol_{suffix}"] = self.pick(
                None, 0.0, 0.02, 0.4, 15.0, 316.0, 317.0, 1550.63
            )
        for prefix, typical_volume in (("melt", 500), ("week2", 25)):
            values[f"{prefix}_forecast"] = self.chance(0.7)
            values[f"{prefix}_vmin"] = self.amount(0, typical_volume)
            values[f"{prefix}_vmax"] = self.amount(
                typical_volume / 2, 2 * typical_volume
            )
            values[f"{prefix}_associate"] = self.pick(*RIVERS)
        return values

    def level(self) -> float:
        return self.pick(90.0, 100.0, 105.0, 110.0, 120.0, self.amount(95, 125))

    def line_values(self) -> dict:
        limit_ab = self.pick(93.15, 10.0, 10.03, 10.05, 10.06, 10.09)
        return {
            "limit_ab": limit_ab,
            "limit_ba": self.pick(50.0, 50.0, 50.05),
            "operative": self.chance(0.75),
        }

    def add_overrides(self) -> None:
        entities_by_sheet = {
            "cost": THERMALS + UNITS,
            "reservoir": RIVERS,
            "soft": (*RESERVOIRS, "Lago "),
            "line": LINES,
        }
        for sheet in (*entities_by_sheet, *registry.OUTAGE_SHEETS, "notes"):
            for _ in range(24 if sheet in entities_by_sheet else 8):
                start = self.day()
                self.add(
                    "date_overrides",
                    sheet=sheet,
                    entity=self.pick(
                        "Nobody", *entities_by_sheet.get(sheet, THERMALS[:5])
                    ),
                    start_date=start,
                    end_date=start + timedelta(self.pick(-2, 0, 3, 3, 20, 70, 30_000)),
                    unit_cost=self.pick(
                        10.0, 10.004, 10.005, -4.45, self.amount(0, 1200)
                    ),
                    level_min=self.level(),
                    level_max=self.level(),
                    p_min=self.pick(None, self.amount(0, 200)),
                    p_max=self.pick(None, 0.0, self.amount(0, 300)),
                    **self.line_values(),
                )
        for sheet, entities, n_rows in (
            ("plant", THERMALS + UNITS[:1], 60),
            ("line", (*LINES, "Z", "B"), 9),
        ):
            for _ in range(n_rows):
                first_block = self.rng.randint(-1, 70)
                self.add(
                    "block_ranges",
                    sheet=sheet,
                    entity=self.pick(*entities),
                    first_block=first_block,
                    last_block=first_block + self.pick(-2, 0, 2, 9),
                    p_min=self.pick(
                        2.6749999999999994, -2.675, -0.001, 2.67499999999, 1.005
                    ),
                    p_max=self.amount(0, 1e7),
                    **self.line_values(),
                )

    def add_inflows(self) -> None:
        for plant, source in itertools.product(
            (*self.rng.sample(RIVERS, 3), "Stray", None), range(5)
        ):
            is_constant = self.chance(0.1)
            for scenario in self.rng.sample(range(1, 6), self.pick(1, 4, 5, 5, 5, 5)):
                self.seq += 1
                for week in range(6) if source in (0, 4) else range(50):
                    flow = 7.7 if is_constant else self.amount(-3, 70)
                    flow = (
                        self.pick(None, float("nan"))
                        if self.chance(0.3 if source == 0 else 0.005)
                        else flow
                    )
                    row = (self.case_id, source, self.seq, plant, scenario, week, flow)
                    self.tables["inflows"] += [row] * self.rng.choices(
                        (0, 1, 2), (1, 200, 10)
                    )[0]

    def add_cells(
        self, sheet: str, row_no: int, first_col: int, texts: list, junk: float = 0.08
    ) -> None:
        for col_no, text in enumerate(texts, start=first_col):
            text = self.pick(*MALFORMED_VALUES) if self.chance(junk) else str(text)
            cell = (
                self.case_id,
                sheet,
                row_no,
                col_no,
                text,
                self.pick("text", "text", "number", None),
            )
            self.tables["sheet_cells"] += [cell] * self.pick(1, 1, 1, 2)

    def number(self) -> str:
        return self.pick(" 4.0 ", ".5", "-4", "1e-05", "2.9", str(self.amount(0, 900)))

    def time(self) -> str:
        return self.pick(
            f"{self.day()}",
            f" {self.day()} 07:00:01",
            f"{self.day()} 23:00:00",
            "2023-02-30",
        )

    def add_sheets(self) -> None:
        n_sims, n_scenarios = {7: (5, 4), 8: (0, 3)}.get(self.case_id) or self.pick(
            (4, 4), (5, 5), (4, 5)
        )
        pinned_scenarios = (
            self.rng.sample(range(1, 5), 3) if self.chance(0.9) else (2, 2, 9)
        )
        for row_no, value in enumerate(
            (n_sims, 1, f"{n_scenarios}.0", *pinned_scenarios), start=1
        ):
            self.add_cells(
                registry.SETTINGS.name, row_no, 1, ["Label", "", value], junk=0.02
            )
        for layout in registry.REGISTRY[1:]:
            for sheet in (name for name in layout.sheet_names if self.chance(0.75)):
                n_rows = (
                    56
                    if layout in (registry.AGREEMENT_A, registry.AGREEMENT_B)
                    else self.pick(1, 14, 24)
                )
                for row_no in range(n_rows):
                    if self.chance(0.95):
                        self.add_cells(
                            sheet,
                            row_no,
                            layout.first_col,
                            self.sheet_row(layout, row_no),
                        )
        for sheet, row_no in itertools.product(
            (" Notes 2 ", "baterias"), self.rng.sample(range(13), 4)
        ):
            self.add_cells(
                sheet,
                row_no,
                self.pick(0, 3),
                ["x"] * self.pick(1, 5, 30),
                self.pick(0.1, 1),
            )

    def sheet_row(self, layout: registry.SheetLayout, row_no: int) -> list:
        numbers = [self.number() for _ in range(12)]
        if layout == registry.FLAGS:
            label = self.pick("Flag Pronóstico Deshielo", "Flag Pronóstico 2s")
            return [label, self.pick("TRUE", "TRUE", "1", "-0.5", "true", "0")]
        if layout == registry.PROJECTS:
            return [self.time(), self.time(), self.pick(*BUSES), numbers[0], "Mine"]
        if layout == registry.BATTERIES:
            return [
                numbers[0],
                self.pick("B1", " B1 ", "B2"),
                *numbers[1:5],
                " Charger ",
                numbers[5],
            ]
        if layout == registry.CORRECTIONS:
            target, name = self.pick(
                ("demand", "Norte"), ("demand", "Sur"), ("battery", "B1")
            )
            return [
                target,
                name,
                self.pick(1, "2.0"),
                self.pick("set", "add", "add", "Set"),
                numbers[0],
            ]
        if layout == registry.RENEWABLES:
            return [self.pick(*THERMALS[:3]), self.pick(1, "2.0", 3, 99), *numbers[:2]]
        if layout in (registry.AGREEMENT_A, registry.AGREEMENT_B):
            return [
                "Clause",
                "m3/s",
                self.pick(0, 1, "3.0", 12, 20, -1),
                *numbers[: self.pick(1, 4, 12)],
            ]
        if layout in registry.OUTAGE_SHEETS.values() and row_no == layout.header_row:
            start_header = self.pick(
                "Fecha de inicio", "fec_ini", "Fin del inicio", "FINAL"
            )
            return [
                self.pick("Centrales", "CENTRAL", "Central "),
                start_header,
                "Fin",
                "Potencia mínima",
                "p_disp",
            ]
        if layout in registry.OUTAGE_SHEETS.values():
            return [self.pick(*THERMALS), self.time(), self.time(), *numbers[:2]]
        return [self.pick(*RIVERS), self.pick(*RIVERS, *numbers), *numbers[:7]]

    def add_curves_and_readings(self) -> None:
        defaults = {
            "form": "poly",
            "lo_closed": True,
            "hi_closed": True,
            "x_shift": 0,
            "x_scale": 1,
            "x_power": 1,
        }
        x_transform = {"x_shift": 100, "x_scale": 2}
        segments = [
            ("lago", "volume", [0], {"hi": 100, "hi_closed": False}),
            ("lago", "volume", [1, 6, 0.5], {"lo": 100, "hi": 110, **x_transform}),
            (
                "lago",
                "volume",
                [1, 6, 0.25, 0.05],
                {"lo": 105, "y_max": 150, **x_transform},
            ),
            ("lago", "level", [100], {"hi": 1}),
            (
                "lago",
                "level",
                [100, 1.5],
                {"form": "newton", "x_power": 0.5, "tol": 0.005, "max_steps": 11},
            ),
            ("lago", "efficiency", [1, 0.01], {"y_min": 2.0}),
            ("lago", "seepage", [1], {"hi": 110, "hi_closed": False}),
            ("lago", "seepage", [5, 0.1], {"lo": 110}),
            (
                "pozo",
                "volume",
                [5000, -100, 0.5],
                {"lo": 100, "lo_closed": False, "y_min": 3},
            ),
            ("pozo", "level", [5000, -100, 0.5], {"form": "root", "hi": 180}),
            ("estero", "volume", [15], {}),
            (
                "estero",
                "level",
                [100],
                {"form": "newton", "tol": 0.005, "max_steps": 3},
            ),
        ]
        self.tables["curve_segments"] = [
            {
                "segment_id": segment_id,
                "reservoir": name,
                "curve": curve,
                "coef": coef,
                **defaults,
                **overrides,
            }
            for segment_id, (name, curve, coef, overrides) in enumerate(segments)
        ]
        for reading_id in range(300):
            read_at = self.pick(
                None,
                *(datetime(2024, 9, 7) + timedelta(hours=12 * k) for k in range(9)),
            )
            level = self.pick(
                None, float("nan"), self.level(), self.level(), self.level()
            )
            volume = self.pick(None, None, float("nan"), self.amount(-10, 200))
            row = (
                reading_id,
                self.pick(*RIVERS, None),
                read_at,
                datetime(2024, 10, 1),
                level,
                volume,
            )
            self.tables["reservoir_readings"] += [row] * self.pick(1, 1, 2)
