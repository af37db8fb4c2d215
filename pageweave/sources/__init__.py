"""Readers, line formats, writers and stored tables."""
