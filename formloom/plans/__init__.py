"""Lazy query plans for the registry's datasets: the clean layer, derived tables and study ids."""
