"""Operators for preparing language-model training data at scale.

Each module holds one operator with its own interface, and a function of
``(spark, tables_dir)`` that applies it to a whole table.
"""
