"""Outputs: bar tables, their layout, staging reloads and the staged upsert."""
