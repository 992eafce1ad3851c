"""Readers and writers for the file layouts feedback arrives in."""
