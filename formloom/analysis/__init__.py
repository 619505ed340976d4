"""Analyses of the cleaned tables: progression, survival, biobank samples, data profiling and models."""
