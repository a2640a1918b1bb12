"""Batch jobs. Each job takes its input and output locations and is safe to rerun."""
