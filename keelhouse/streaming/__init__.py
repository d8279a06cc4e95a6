"""Continuous variants: RAW history and landing files processed as streams."""
