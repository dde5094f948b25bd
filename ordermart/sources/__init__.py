"""Readers for the raw feeds and the landing-zone checks."""
