"""Operators that prepare text for language-model training.

Extraction, quality rules, language labels, fingerprints, near-duplicate groups,
source mixing, token files and packing.  Nothing else in the library imports
this package.
"""
