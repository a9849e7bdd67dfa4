"""Operators for preparing text corpora: language, quality, duplicates, mixing, tokens.

Each module holds one operator with its own general interface; ``queries`` applies them to
a folder of tables. Nothing outside this subpackage imports it.
"""
