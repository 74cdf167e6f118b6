"""Training data preparation for language models: filtering, deduplication, scoring, formatting and tokenization.

Document operators read the columns `doc_id` (an integer) and `text`. Nothing else in the library depends on
this package.
"""
