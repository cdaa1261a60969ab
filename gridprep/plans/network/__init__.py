"""River and grid connectivity."""
