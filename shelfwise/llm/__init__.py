"""Operators that prepare text and vectors for language-model training.

Each module holds one operator over DataFrames: nearest-neighbour search, near-duplicate
and repeated-line removal, sharding, language identification, quality rules and scores,
subword encoding, sequence packing and personal-data detection. `jobs` applies them to a
folder of tables.
"""
