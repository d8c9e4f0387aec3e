"""Readers and writers for feeds, files, databases and lake tables."""
