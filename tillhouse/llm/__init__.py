"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

The operators take and return DataFrames. `queries` applies each to the tables of a corpus folder.
Nothing else in the library depends on this package.
"""
