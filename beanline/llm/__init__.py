"""Operators that turn a raw document collection into training data for language models.

Each module holds one operator with a general interface and, at its end, a job that applies it to
the ``documents`` (or ``embeddings``) table of a folder:

* ``language_id``      - language of a text from a recurrent network over its bytes.
* ``near_duplicates``  - near-equal documents by b-bit MinHash.
* ``repeated_passages``- passages that occur in several documents, by sorted window hashes.
* ``personal_data``    - e-mail, IP, card and phone numbers by patterns and a skip-chain CRF.
* ``quality_rules``    - text quality ratios and verdicts in one projection.
* ``licence_notices``  - licence notices by word-bigram similarity to templates.
* ``mixing``           - repeat or drop documents so that sources reach target weights.
* ``packing``          - pack token sequences of documents into fixed-length sequences.
* ``token_store``      - token-id files with a perfect-hash index for keyed access.
* ``neighbours``       - nearest neighbours of vectors by a neighbour graph.
* ``collocations``     - phrases whose words come together more often than by chance.
* ``conversations``    - repair of turn order and faulty turns in conversations.
* ``secret_scan``      - passwords, keys and tokens by keywords, patterns and checksums.

``words`` and ``tokens`` are shared helpers.
"""
