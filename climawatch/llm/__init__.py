"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface, and the job that runs
it over a folder of tables (``documents``, ``labels``, ``benchmark``,
``pages``).
"""
