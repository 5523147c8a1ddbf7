"""Readers for the stream envelope, the landing folder and stored tables."""
