"""Text corpus preparation for language model training: filtering, deduplication, tokenization and data layout.

Every operator takes a DataFrame with `doc_id` and `text` columns. Nothing else in the library imports this
package, and it is the only one that runs Python on the executors.
"""
