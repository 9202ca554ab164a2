"""Readers and writers for table stores, dumps, databases, catalogue files and layouts."""
