"""Typed reads of the raw feeds, the stored table layout and model storage."""
