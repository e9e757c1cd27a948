"""Readers, writers and the persistent result cache."""
