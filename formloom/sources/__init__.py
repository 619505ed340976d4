"""Readers for the registry's sources and writers for job outputs."""
