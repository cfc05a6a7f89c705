"""Readers and writers: warehouse tables, CSV files, word lists, lake tables and databases."""
