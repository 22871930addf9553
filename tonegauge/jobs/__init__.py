"""Batch jobs that read input tables, write results and read the written output back."""
