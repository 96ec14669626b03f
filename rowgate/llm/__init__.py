"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents (``doc_id``, ``text``) or web pages (``url``, ``html``).
:mod:`rowgate.llm.queries` applies each of them to a folder of tables. Nothing else in the library
depends on this package.
"""
