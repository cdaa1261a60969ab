"""Pre-run validation checks for a study."""
