"""Operators that prepare text, web and chat data for training language models.

Operators are DataFrame transformations, independent of storage paths. :mod:`cardpulse.llm.jobs` applies them to the
tables in a corpus directory. Nothing else in the library depends on this package.
"""
