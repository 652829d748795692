"""Readers for the plant tables: raw readings, scores and reference tables."""
