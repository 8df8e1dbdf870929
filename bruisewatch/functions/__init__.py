"""Column expressions: units, magnitudes, impact measures, time helpers, text."""
