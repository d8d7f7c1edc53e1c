"""Readers for stored tables and parsers for landed provider payloads."""
