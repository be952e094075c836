"""Readers for delivered files and site sheets, and table storage."""
