"""Prepare a text corpus for training a language model.

Filtering is in ``quality``, ``licenses``, ``secrets`` and ``urls``; similarity and search in
``simhash``, ``sketches`` and ``search``; tokenization and output in ``pieces``, ``byte_bpe``,
``packing`` and ``token_store``. ``queries`` applies them to the tables in a data directory.

Operators read only the specified columns, so other columns never cause conflicts, regardless of
their names. Null text is treated as an empty string, and texts are never truncated.
"""
