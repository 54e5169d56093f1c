"""Reusable DataFrame operators: scoping, measures, ranking, top-k and checks.

Each operator takes and returns DataFrames and names its columns through
arguments, so it applies to any table with the right shape.
"""
