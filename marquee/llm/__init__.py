"""Text corpus preparation for language model training.

Covers filtering, near-duplicate removal, pseudonymisation, tokenisation and packing, plus archive conversion,
licence scans and vector search. The rest of the library does not depend on this package.
"""
