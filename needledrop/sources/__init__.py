"""Readers and writers: archive tables, JSON manifests, snapshot records, warehouse sets."""
