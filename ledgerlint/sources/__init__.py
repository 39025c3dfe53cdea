"""Readers and writers for the job's tables and landing files."""
