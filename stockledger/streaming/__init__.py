"""Structured Streaming jobs that keep the ledger and the reports current as
statement deliveries arrive."""
