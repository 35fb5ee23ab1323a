"""Readers and writers of the shop's data."""
