"""Training corpus preparation for language models.

=================== =========================================================================
``language``        Language identification with hyperdimensional trigram profiles
``url_filter``      Allowlist and blocklist rules on host suffixes and path prefixes
``jaccard``         Near-duplicate detection with MinHash LSH and exact Jaccard similarity
``repeats``         Cross-document substring deduplication with run-length indexes
``decontamination`` Benchmark leak detection with latent semantic retrieval
``neighbours``      Maximum inner product search with multi-index hashing
``packing``         Fixed-length sequence packing with cutting-stock patterns
``sharding``        Byte-balanced sharding with a versioned map of virtual slots
``token_files``     Token id storage in patched frame-of-reference blocks
``warc``            Web archive storage in seekable Zstandard bundles
=================== =========================================================================

``queries`` applies each operator to its table. Nothing outside this package imports it.
"""
