"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, texts are never truncated, duplicate rows and
rows with a null id each get their own result, empty input produces empty output, and
extra columns are ignored regardless of their names.

Nothing else in the library depends on this package.
"""
