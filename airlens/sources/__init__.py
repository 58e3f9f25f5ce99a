"""Readers of the stored tables, clean views and the holiday calendar."""
