"""Readers for stored tables, topics and dimensions."""
