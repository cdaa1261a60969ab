"""Evaluation of piecewise polynomial curves.

A curve is evaluated at x using the segment with the lowest ``segment_id`` whose range contains x. The value
is a polynomial in u = ((x - x_shift) / x_scale) ^ x_power, clamped between ``y_min`` and ``y_max``.

A curve is a struct. ``segments`` is an array of ``SEGMENT_STRUCT`` sorted by id. ``knots`` holds the sorted,
distinct range endpoints ``x``, each with the index of the segment that applies ``at`` the knot and of the one
that applies ``above`` it, up to the next knot. Overlaps are therefore resolved in advance, and segment lookup
is a binary search over the knots using the curve's precomputed ``steps``.
"""

from gridprep.functions.numeric import finite_or_null
from gridprep.functions.search import find_floor_index
from gridprep.functions.sql import let

# Newton iteration limit for segments that do not set ``max_steps``.
DEFAULT_MAX_STEPS = 100

_DERIVATIVE_COEFFICIENTS = "IF(size(coef) > 1, slice(transform(coef, (c, i) -> c * i), 2, size(coef)), array(0D))"


def _to_horner_order(coefficients: str) -> str:
    return f"""named_struct(
        'top', try_element_at({coefficients}, -1),
        'rest', slice(reverse({coefficients}), 2, size({coefficients})))"""


# A segment table row as a struct, with precomputed fields that keep the evaluation expressions short.
SEGMENT_STRUCT = f"""struct(
    segment_id, form, x_shift, x_scale, x_power, coef, y_min, y_max,
    nvl(tol, 0) AS tol, nvl(max_steps, {DEFAULT_MAX_STEPS}) AS max_steps,
    {_to_horner_order("coef")} AS polynomial,
    {_to_horner_order(_DERIVATIVE_COEFFICIENTS)} AS derivative)"""


def normalize_curve_name(reservoir: str) -> str:
    """Normalize a reservoir name into the lookup key for its curves."""
    return f"lower(trim({reservoir}))"


def find_segment(curve: str, x: str) -> str:
    """Return the curve segment that applies at ``x``, or null if there is none."""
    return let(
        "knot_no", _find_knot_index(curve, x), _get_segment_at_knot(curve, "knot_no", x)
    )


def evaluate_curve(curve: str, x: str) -> str:
    """Evaluate the curve at ``x``; return null if no segment applies or the result is not finite."""
    return let("s", find_segment(curve, x), evaluate_segment("s", x))


def evaluate_segment(segment: str, x: str) -> str:
    """Evaluate a segment at ``x``; return null if the result is not finite."""
    clamped = finite_or_null(f"least(greatest(y, {segment}.y_min), {segment}.y_max)")
    return _evaluate_horner(
        segment, "polynomial", x, f"IF(y <= double('inf'), {clamped}, NULL)"
    )


def evaluate_segment_slope(segment: str, x: str) -> str:
    """Evaluate a segment's derivative with respect to ``x``, ignoring ``y_min`` and ``y_max``."""
    inner_derivative = (
        f"{segment}.x_power * pow({_scale_input(segment, x)}, {segment}.x_power - 1D)"
    )
    return _evaluate_horner(
        segment,
        "derivative",
        x,
        finite_or_null(f"try_divide(y * {inner_derivative}, {segment}.x_scale)"),
    )


def level_at_volume(level_segment: str, volume_curve: str, volume: str) -> str:
    """Compute the reservoir level for a given ``volume``.

    The form of ``level_segment`` selects the method: evaluate it directly ('poly'), solve it as a quadratic
    volume curve ('root'), or use it as the initial guess for Newton's method on the volume curve ('newton').
    """
    a, b, c = (f"get({level_segment}.coef, {index})" for index in range(3))
    root = f"try_divide(-{b} + sqrt({b} * {b} - 4D * {c} * ({a} - {volume})), 2D * {c})"
    return f"""CASE {level_segment}.form
        WHEN 'poly' THEN {evaluate_segment(level_segment, volume)}
        WHEN 'root' THEN {finite_or_null(root)}
        WHEN 'newton' THEN {_solve_newton(level_segment, volume_curve, volume)} END"""


def _solve_newton(level_segment: str, curve: str, target: str) -> str:
    """Invert the curve with Newton's method, reusing the knot index until a step leaves the knot's interval."""
    in_same_interval = f"guess.x >= get({curve}.knots, guess.knot_no).x AND guess.x < get({curve}.knots, guess.knot_no + 1).x"
    knot_index = (
        f"IF({in_same_interval}, guess.knot_no, {_find_knot_index(curve, 'guess.x')})"
    )
    residual = f"{evaluate_segment('s', 'guess.x')} - {target}"
    step = let(
        "s",
        _get_segment_at_knot(curve, "knot_no", "guess.x"),
        f"try_divide({residual}, {evaluate_segment_slope('s', 'guess.x')})",
    )
    next_guess = f"""named_struct(
        'x', {finite_or_null("guess.x - step")}, 'knot_no', knot_no, 'done', nvl(step, 0) = 0 OR abs(step) < {level_segment}.tol)"""
    return f"""aggregate(
        array_repeat(0, {level_segment}.max_steps),
        named_struct('x', {evaluate_segment(level_segment, target)}, 'knot_no', -1, 'done', false),
        (guess, unused) -> IF(guess.done, guess, {let("knot_no", knot_index, let("step", step, next_guess))})).x"""


def _find_knot_index(curve: str, x: str) -> str:
    return find_floor_index(f"{curve}.knots", "x", x, f"{curve}.steps")


def _get_segment_at_knot(curve: str, knot_index: str, x: str) -> str:
    knot = f"get({curve}.knots, {knot_index})"
    return f"get({curve}.segments, IF({knot}.x = {x}, {knot}.at, {knot}.above))"


def _scale_input(segment: str, x: str) -> str:
    return f"try_divide({x} - {segment}.x_shift, {segment}.x_scale)"


def _evaluate_horner(
    segment: str, polynomial_field: str, x: str, finish_expr: str
) -> str:
    """Evaluate one of the segment's polynomials by Horner's method, then apply ``finish_expr`` to its value ``y``."""
    u = f"pow({_scale_input(segment, x)}, {segment}.x_power)"
    return f"""aggregate({segment}.{polynomial_field}.rest, {segment}.{polynomial_field}.top,
        (partial, term) -> partial * {u} + term, y -> {finish_expr})"""
