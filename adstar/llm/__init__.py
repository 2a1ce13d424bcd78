"""Operators for preparing large text corpora: filters, fingerprints, de-duplication, mixing, tokens."""
