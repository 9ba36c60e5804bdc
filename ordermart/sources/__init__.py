"""Readers and writers for the lake, the warehouse, exports and scratch storage."""
