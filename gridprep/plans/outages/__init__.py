"""Costs, bounds and outages that temporarily override nominal values."""
