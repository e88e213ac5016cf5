"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames:

* ``near_duplicates``: groups of documents with almost the same word shingles;
* ``line_alignment``: removal of line blocks that an earlier document already has;
* ``quality``: rule figures and a target-against-corpus likelihood ratio;
* ``language``: word-level language labels for mixed-language text;
* ``personal_data``: e-mail, network address, card and phone spans;
* ``ngram_model``: document probabilities under an n-gram model;
* ``packing``: token sequences of fixed length with little unused room;
* ``pieces``: sampled subword segmentations that decode to the same bytes;
* ``chat``: conversations as training text with a loss mask;
* ``neighbours``: nearest vectors by inner product;
* ``manifest``: a Merkle tree over all rows, with a proof for each;
* ``token_groups``: documents with similar word shingles, joined over groups;
* ``resampling``: documents drawn to look like a target collection.

``columns``, ``shingles``, ``components``, ``tokens`` and ``scratch`` are shared helpers.  ``queries`` applies the
operators to the stored tables.
"""
