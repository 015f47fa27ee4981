"""Readers and writers: files, catalog tables, message topics and scratch space."""
