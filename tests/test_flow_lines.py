"""Tests comparing batch parsing of inflow lines with a line-by-line reference parser."""

import random
import re
from decimal import Decimal

import pyarrow as pa
import pytest

from gridprep.plans.export.flow_lines import FLOW_LINE_FORMAT

FLOW_PATTERN = r"-?[0-9]{1,16}\.[0-9][0-9]|nan"


def plain_fields(line: str, heading: str | None, place: int) -> tuple:
    prefix_match = re.match(r" *([0-9]{1,9}) +([0-9]+)", line)
    if prefix_match and re.fullmatch("'.*'", heading or ""):
        width = (
            max(len(str(place - 1)), 3)
            if line[prefix_match.end() :].startswith(".")
            else None
        )
        block = prefix_match[2][:width]
        flow_text = line[prefix_match.start(2) + len(block) :]
        if int(block) < 2**31 and not re.sub(FLOW_PATTERN, "", flow_text).strip(" "):
            flows = [
                None if flow == "nan" else Decimal(flow)
                for flow in re.findall(FLOW_PATTERN, flow_text)
            ]
            return int(prefix_match[1]), int(block), flows, None
    return None, None, [], line


@pytest.mark.parametrize("n_lines", [1, 2, 20_000])
def test_batch_parsing_matches_line_by_line_parsing(n_lines):
    # The lines are synthetic, and many are deliberately malformed.
    prefixes = [
        "  001     007",
        "12 1234",
        "1 2",
        "1 2147483648",
        "1 000000000000000000005",
        "1234567890 1",
        "",
        "ñ",
    ]
    fields = [
        "    1.50",
        "   -0.25",
        "     nan",
        "nan",
        "12345.67",
        "-0.00",
        "9" * 16 + ".99",
        *" .a-7é\t",
    ]
    rng = random.Random(n_lines)
    lines = [
        rng.choice(prefixes) + "".join(rng.choices(fields, k=rng.randrange(5)))
        for _ in range(n_lines)
    ]
    headings = rng.choices(["'Río'", "'A'", "''", "'", "'Open", None], k=n_lines)
    positions = rng.choices([0, 1, 2, 1000, 1001, 10_001], k=n_lines)
    numeric_columns = {
        "case_id": [1] * n_lines,
        "line_no": range(n_lines),
        "line_in_section": positions,
    }
    parsed_batch = FLOW_LINE_FORMAT.convert(
        pa.record_batch(
            numeric_columns
            | {"line_text": lines, "heading": pa.array(headings, "string")}
        )
    )
    actual = parsed_batch.select(
        ["hydro_month", "block", "flows", "line_text"]
    ).to_pylist()
    assert [tuple(row.values()) for row in actual] == list(
        map(plain_fields, lines, headings, positions)
    )
