"""Readers for the input tables and the archives, HTML, JSON and tape lines they contain."""
