"""Readers for the raw platform tables and topic captures."""
