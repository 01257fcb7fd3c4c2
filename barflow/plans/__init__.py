"""Whole batch jobs composed from sources, operators and sinks."""
