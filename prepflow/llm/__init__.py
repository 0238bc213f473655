"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface, and next to it the named query of
``(spark, folder)`` that applies the operator to a whole table.

* ``warc``             - write and read WARC archives compressed with a Zstandard dictionary.
* ``language``         - language identification from word frequencies with n-gram backoff.
* ``embedding_dups``   - near-duplicate vectors through a robust-pruned neighbour graph.
* ``line_dups``        - boilerplate lines by their frequency within a site.
* ``mixing``           - sampling of sources to target weights in a domain-language-source tree.
* ``repeats``          - repeated byte strings through suffix and longest-previous-factor arrays.
* ``licences``         - recognition of licence texts from sentence identifiers.
* ``near_dups``        - near-duplicate documents through one-permutation MinHash.
* ``url_filter``       - URL rules and boosted trees on lexical features.
* ``decontamination``  - passages of benchmark items found through a BM25 index.
* ``conversation_trie`` - shared openings of conversations in a prefix trie.
* ``toxicity``         - toxic passages as maximal scoring segments of word log-odds.
* ``periodic_runs``    - loops of words found through suffix arrays, and their removal.
"""
