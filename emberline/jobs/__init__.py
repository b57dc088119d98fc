"""Batch job entry points. Each job takes its output paths as arguments and is safe to rerun."""
