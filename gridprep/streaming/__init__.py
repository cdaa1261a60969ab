"""Streaming jobs that incrementally update stored tables from new files.

Data may arrive arbitrarily late, so state cannot be bounded by a watermark. The stored tables hold
the state instead, and every update is idempotent: replaying a batch after a restart has no effect.
"""
