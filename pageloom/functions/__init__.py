"""Column functions: JSON text helpers, time parsing and Link header parsing."""
