"""Text corpus preprocessing for language-model training: filtering, deduplication, redaction, search and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. For all operators:

- Undocumented input columns are never read, so they cannot cause name collisions.
- Empty input produces an empty result with the usual schema.
- Texts are never split or truncated. A task processes a few megabytes at a time, or a single text if it is larger.

Each operator documents how it handles nulls, ties and duplicates. Nothing else in panelcast imports this subpackage.
"""
