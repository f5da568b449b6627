"""Column expressions for timestamps, prices and strict parsing of strings into typed values."""
