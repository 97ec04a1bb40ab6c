"""Readers and writers for the weather API, the landing folder, catalog tables and scratch space."""
