"""Composed batch jobs over stored tables, and named queries over a folder of feeds."""
