"""Operators that prepare text collections for language-model training.

Each module holds one operator with its general interface, and the report query built on it.
"""
