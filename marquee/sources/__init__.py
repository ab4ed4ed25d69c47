"""Readers and writers: the stored tables, CSV drops, Parquet folders and models."""
