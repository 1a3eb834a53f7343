"""Explicit schemas, readers and writers."""
