"""Declared schemas, readers and writers for the library's tables."""
