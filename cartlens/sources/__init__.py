"""Readers and writers: raw feeds, CSV exports, and saved result tables."""
