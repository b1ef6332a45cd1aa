"""Operators that turn a raw text corpus into training data for a language model.

The rest of the library never imports this package, so it can be left out of an installation.
"""
