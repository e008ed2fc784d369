"""Readers for the order tables and the record log, and sinks for results."""
