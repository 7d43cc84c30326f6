"""Batch jobs that read input tables and write results to target locations."""
