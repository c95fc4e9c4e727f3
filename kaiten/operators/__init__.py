"""Reusable DataFrame operators: dedupe, joins, interval expansion, ranking."""
