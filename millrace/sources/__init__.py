"""Readers and writers for files, tables, message logs and databases."""
