"""Typed table readers, staging of loads and export-time parsing."""
