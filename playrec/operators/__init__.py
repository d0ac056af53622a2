"""Reusable DataFrame operators: dedup, unnesting, joins, ranking, indexing,
extraction from captured responses, factor models and message checks."""
