"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the
library depends on this package.

=================  ==================================================================
``quality``        Scores text quality using the nearest labelled neighbours
``language``       Identifies the language of texts with a string kernel
``personal_data``  Detects personal data (PII) using weak supervision
``lines``          Incrementally removes lines duplicated across many documents
``passages``       Deduplicates passages, keeping the first occurrence in the corpus
``near_copies``    Clusters near-duplicate documents
``leaks``          Detects benchmark contamination, including edited items
``neighbours``     Searches embeddings by inner product
``tokens``         Encodes and decodes texts with a byte-level BPE vocabulary
``shards``         Range-partitions records into equally sized shards
=================  ==================================================================
"""
