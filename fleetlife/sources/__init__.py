"""Readers and writers: stored tables, CSV files, message topics, versioned outputs."""
