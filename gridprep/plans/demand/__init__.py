"""Compute demand per bus from load shapes and energy targets."""
