"""Operators for preparing text corpora: filtering, de-duplication, scanning and encoding."""
