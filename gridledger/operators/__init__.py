"""Reusable DataFrame operators: validation, deduplication, dimension history, joins and sequences."""
