"""Readers and writers: dump files, JSON files, flat text and stored tables."""
