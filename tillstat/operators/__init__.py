"""Reusable DataFrame operators: filters, aggregates, windows and sketches."""
