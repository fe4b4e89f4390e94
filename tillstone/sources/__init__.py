"""Readers, writers and the output stores that jobs publish their tables to."""
