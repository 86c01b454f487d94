"""Readers and writers: explicit schemas, raw CSV lines, prediction files and keyed tables."""
