"""Readers for SQL databases, REST APIs and object-store files."""
