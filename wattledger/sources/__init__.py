"""Readers for the input tables and the raw documents and files they contain."""
