"""Test the row order of the hourly demand table.

The table is much larger than its input, and row order determines how well it compresses on disk.
"""

from datetime import date

import pytest

from gridprep.plans.demand.jobs import hourly_bus_demand
from gridprep.sources.schemas import SHAPE_COLUMNS
from tests.support import make_case_rows, write_study


def test_rows_are_grouped_by_bus_and_day_and_sorted_by_hour(spark, tmp_path):
    shapes = (
        {
            "sector": "R",
            "bus": bus if hour == 24 else None,
            "hour_no": hour,
            **dict.fromkeys(SHAPE_COLUMNS, hour),
        }
        for bus in ("Norte", "Sur")
        for hour in range(24, 0, -1)
    )
    target = {
        "month_label": "Abr",
        "start_date": date(2024, 4, 1),
        "n_days": 5,
        "gwh_r": 3.0,
    }
    folder = write_study(
        tmp_path,
        load_shapes=make_case_rows(*shapes),
        energy_targets=make_case_rows(target),
    )
    rows = hourly_bus_demand(spark, folder).collect()
    assert [row.hour_no for row in rows] == [*range(1, 25)] * 10
    assert (
        len({(index // 24, row.bus, row.cal_date) for index, row in enumerate(rows)})
        == 10
    )
    assert [row.mw for row in rows] == pytest.approx([row.hour_no for row in rows])
