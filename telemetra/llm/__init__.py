"""Preparation of text corpora for language-model training.

Filtering, deduplication, scanning and mixing of whole document tables.  Each
module holds one operator; ``jobs`` applies them to a folder of tables.
Nothing else in the library imports this subpackage.
"""
