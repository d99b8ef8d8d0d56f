"""Readers and writers: service tables, CSV uploads, raw zone and report files."""
