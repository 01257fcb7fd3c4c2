"""Inputs: landed API responses, their decoded bar records, stored bar tables, the REST fetch."""
