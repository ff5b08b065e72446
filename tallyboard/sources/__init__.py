"""Readers and writers for tables, directories and the JSON file formats."""
