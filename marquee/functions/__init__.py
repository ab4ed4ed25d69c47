"""Reusable column expressions and distributed ordering helpers."""
