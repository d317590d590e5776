"""Readers and parsers for the stored tables and the raw deliveries."""
