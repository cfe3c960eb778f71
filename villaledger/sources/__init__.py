"""Readers for the captured pages, the listing runs and the history sheet."""
