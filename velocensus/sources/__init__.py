"""Readers and writers for external formats: tables, pages, responses and snapshots."""
