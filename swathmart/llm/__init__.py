"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Most operators scan it more
than once, so it should be a materialized table, or a projection or filter of one. All operators
process the full text, treat null text as empty, and return an empty result for an empty corpus.
Words are delimited by ASCII whitespace.

Nothing else in the library depends on this package.
"""
