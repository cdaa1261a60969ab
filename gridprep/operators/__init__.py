"""General-purpose, skew-resistant DataFrame operators that never require a key's rows to fit in one task."""
