"""Readers and writers for shared storage."""
