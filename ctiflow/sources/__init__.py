"""Landed tables and the per-source normalizers that turn payload bodies
into records."""
