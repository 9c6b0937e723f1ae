"""Training data preparation: filtering, deduplicating, mixing, tokenizing and searching a corpus.

Text operators read the `doc_id` and `text` columns; vector operators read `vec_id` and `embedding`.
IDs are integers. Other columns are never read, and are overwritten if they share a name with an
output column. Empty input produces an empty result. See README.md in this folder for an overview.
"""
