"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Other columns are ignored
regardless of name, and operators that filter or transform documents pass them through unchanged. Empty input gives an
empty result with the usual schema. Each document is processed whole, so it must fit in a single task's memory.

Nothing else in the library depends on this package.
"""
