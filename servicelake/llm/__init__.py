"""Preparing text, vectors and tokens for model training.

One module per operation. Each has a general function over DataFrames and a query
``(spark, data_dir) -> DataFrame`` that applies it to a whole stored table:

* ``passages``     -- cut byte strings that occur more than once (suffix order).
* ``quality``      -- co-trained quality scores from text and page metadata.
* ``vectors``      -- near-duplicate vectors by cosine within k-means cells.
* ``lines``        -- drop lines that many documents share.
* ``toxicity``     -- misspelling-tolerant toxic-term scores.
* ``shingles``     -- documents linked by word n-gram Jaccard similarity.
* ``copies``       -- exact copies by sorting content.
* ``licenses``     -- licence statements found by rare words and positions.
* ``bytepairs``    -- byte-pair encoding and decoding.
* ``packing``      -- documents packed into fixed-length token sequences.
* ``collocations`` -- phrases that stand together more often than their parts explain.
* ``divergence``   -- sources of a language compared by their wording.
* ``neighbours``   -- nearest vectors found through a forest of trees.

``documents`` holds readers and helpers that these modules share.
"""
