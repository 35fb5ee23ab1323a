"""Reusable DataFrame operators the shop jobs are built from."""
