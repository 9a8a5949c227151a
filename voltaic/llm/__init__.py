"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames:

* ``language``     - language identification with hyperdimensional profiles.
* ``exact``        - exact deduplication as a stateful stream.
* ``simhash``      - near-duplicate groups by SimHash and vantage points.
* ``mixing``       - mixing sources to target weights.
* ``packing``      - packing token sequences of balanced cost.
* ``quality``      - quality scores by nearest-neighbour voting.
* ``fingerprints`` - mergeable bottom-k sketches of documents.
* ``lines``        - near-duplicate line removal by a set-similarity join.
* ``repeats``      - removal of long repeated byte strings by suffix arrays.
* ``spelling``     - spelling variants in a vocabulary.
* ``similarity``   - documents with similar sets of word shingles.
* ``alignment``    - tokens of two tokenizers lined up over the same text.
* ``warc``         - web archives with an index and byte-range reads.

``queries`` applies each to the tables of a folder.
"""
