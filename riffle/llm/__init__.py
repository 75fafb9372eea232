"""Operators that prepare text corpora for training language models.

Each module holds one operator as a DataFrame-to-DataFrame function; `queries`
applies them to the stored tables. Nothing outside this subpackage imports it.
"""
