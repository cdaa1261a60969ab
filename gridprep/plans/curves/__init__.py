"""Apply reservoir curves to gauge readings."""
