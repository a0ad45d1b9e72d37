"""Readers for the landed ingest inputs and for published outputs."""
