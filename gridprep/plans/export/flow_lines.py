"""Vectorized parsing of inflow file lines, one Arrow batch at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridprep.functions.text import MISSING_TEXT
from gridprep.sources.case_lines import LineFormat

_PLANT_NAME_PATTERN = r"(?s)^'.*'$"
_MONTH_AND_BLOCK_PATTERN = r"^ *(?P<month>\d{1,9}) +(?P<digits>\d+)(?P<point>\.?)"
# Every flow has two decimal places, so its end is unambiguous even with no space before the next one.
_FLOW_VALUES_PATTERN = rf"^(?: *(?:-?\d{{1,16}}\.\d\d|{MISSING_TEXT}))*$"

_INT_DIGITS_PATTERN = r"^0*\d{1,10}$"
_MAX_BLOCKS = 2**31 - 1


def _parse_flow_lines(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Parse the flow lines under each plant heading into fields. All other lines keep their raw ``line_text``."""
    text = lines["line_text"]
    heading = lines["heading"]
    plant = _null_unless(
        pc.match_substring_regex(heading, _PLANT_NAME_PATTERN),
        pc.utf8_slice_codeunits(heading, 1, -1),
    )
    month, digits, decimal_point = pc.extract_regex(
        text, _MONTH_AND_BLOCK_PATTERN
    ).flatten()
    flow_text = text
    for trim_chars in (" ", "0123456789") * 2:
        flow_text = pc.ascii_ltrim(flow_text, trim_chars)

    # A wide first flow leaves no space after the block number. Blocks are numbered sequentially from 1,
    # so the width of the block number can be inferred from the line's position.
    block_lengths = pc.utf8_length(
        pc.subtract(lines["line_in_section"], 1).cast(pa.string())
    )
    block_widths = _null_unless(
        pc.equal(decimal_point, "."), pc.max_element_wise(block_lengths, 3)
    )
    for width in block_widths.drop_null().unique().to_pylist():
        needs_split = pc.equal(block_widths, width).fill_null(False)
        flow_text = pc.if_else(
            needs_split,
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(digits, width), flow_text, ""
            ),
            flow_text,
        )
        digits = pc.if_else(
            needs_split, pc.utf8_slice_codeunits(digits, 0, width), digits
        )

    block = _null_unless(
        pc.match_substring_regex(digits, _INT_DIGITS_PATTERN), digits
    ).cast(pa.int64())
    flow_text = pc.ascii_rtrim(flow_text, " ")
    has_valid_key = pc.and_(
        plant.is_valid(), pc.less_equal(block, _MAX_BLOCKS).fill_null(False)
    )
    has_flows = pc.and_(
        has_valid_key, pc.match_substring_regex(flow_text, _FLOW_VALUES_PATTERN)
    )
    return pa.record_batch(
        {
            **{name: lines[name] for name in ("case_id", "line_no", "line_in_section")},
            "has_heading": heading.is_valid(),
            "plant": plant,
            "block": _null_unless(has_flows, block).cast(pa.int32()),
            "hydro_month": _null_unless(has_flows, month).cast(pa.int32()),
            "flows": _flows(pc.if_else(has_flows, flow_text, "")),
            "line_text": _null_unless(pc.invert(has_flows), text),
        }
    )


def _flows(texts: pa.StringArray) -> pa.ListArray:
    """Parse each string into a list of decimals.

    The array must be unsliced, and its strings must contain only flows, with no trailing spaces.
    """
    _, offsets, data = texts.buffers()
    line_starts = np.frombuffer(offsets, np.int32, len(texts) + 1)
    chars = np.frombuffer(data, np.uint8, line_starts[-1])
    # The last three characters of a flow are either a decimal point and two digits, or "nan".
    flow_ends = np.flatnonzero((chars[:-1] == ord(".")) | (chars[1:] == ord("a"))) + 3
    padded_flows = pa.StringArray.from_buffers(
        len(flow_ends), pa.py_buffer(np.r_[0, flow_ends].astype(np.int32)), data
    )
    flows = pc.ascii_ltrim(padded_flows, " ")
    values = _null_unless(pc.not_equal(flows, MISSING_TEXT), flows).cast(
        pa.decimal128(18, 2)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(flow_ends, line_starts, "right").astype(np.int32), values
    )


def _null_unless(condition: pa.BooleanArray, values: pa.Array) -> pa.Array:
    return pc.if_else(condition, values, pa.scalar(None, values.type))


FLOW_LINE_FORMAT = LineFormat(
    _parse_flow_lines,
    """case_id bigint, line_no bigint, line_in_section bigint, has_heading boolean, plant string,
    block int, hydro_month int, flows array<decimal(18, 2)>, line_text string""",
)
