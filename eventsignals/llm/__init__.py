"""Operators for preparing language-model training data at corpus scale.

Every operator takes DataFrames and column names and returns a DataFrame; the
ready-made jobs over a folder of tables are in :mod:`eventsignals.llm.jobs`.
"""
