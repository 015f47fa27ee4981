"""Batch job entry points. Each job takes inputs and output locations and writes its results."""
