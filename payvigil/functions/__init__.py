"""Native column expressions used by the operators (no Python UDFs)."""
