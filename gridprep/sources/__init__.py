"""Readers for input tables, and writers for tables, reports and case folders."""
