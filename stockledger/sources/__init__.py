"""Readers and writers: the three input tables, statement deliveries and report files."""
