"""Shared column expressions: text cleaning, rounding, dates, bins, lookups."""
