"""Idempotent data lake jobs for landing, merging, building and publishing tables."""
