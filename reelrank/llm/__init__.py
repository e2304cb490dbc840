"""Operators that turn crawled pages and documents into training data for language models.

They build on the library's general helpers; nothing else in the library depends on them.
"""
