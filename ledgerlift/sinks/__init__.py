"""Sinks: staging and the three write modes for publishing rows to a tenant's table."""
