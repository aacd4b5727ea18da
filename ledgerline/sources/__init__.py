"""Readers, schemas and sinks for raw tables and written reports."""
