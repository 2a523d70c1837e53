"""Structured Streaming jobs over a landing folder of daily product-event files.

Each job runs with ``trigger(availableNow=True)``: it processes every file that
has arrived, then stops, so a scheduler can run it after each delivery. The
checkpoint folder records progress; a stopped or failed run restarts from it
without losing or repeating input.
"""
