"""Contiguous month and day spines for reports."""
