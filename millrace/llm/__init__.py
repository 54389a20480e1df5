"""Training data preparation for language models: filtering, deduplication, tokenization, packing and storage.

The rest of the library does not depend on this package.
"""
