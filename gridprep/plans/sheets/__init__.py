"""Parse raw workbook cells into typed tables."""
