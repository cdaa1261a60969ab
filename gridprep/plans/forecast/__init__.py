"""The model of the first four stages, driven by observations and forecasts."""
