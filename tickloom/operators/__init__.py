"""Exact, skew-resistant DataFrame operators for data dominated by a single symbol, timestamp or tick."""
