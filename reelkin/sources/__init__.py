"""Readers and writers for the typed tables and the line-oriented text formats."""
