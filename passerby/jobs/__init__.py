"""Batch jobs that read and validate their inputs, write tables and report the results."""
