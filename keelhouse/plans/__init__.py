"""Retail models and end-to-end jobs composed from the generic operators."""
