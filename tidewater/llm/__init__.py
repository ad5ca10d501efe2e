"""Preparing text for language-model training: filtering, joining, rewriting and packing.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies each of them
to a folder of tables.
"""
