"""Readers and writers for transactions, topic messages and stored tables."""
