"""Incremental counts from a feed of weekly refreshes, and late-publication reports."""
