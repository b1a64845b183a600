"""Reusable DataFrame operators: lookups, keys, rule matching, pairs, ranking."""
