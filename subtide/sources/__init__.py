"""Readers for CRM tables and dumps, and writers for results."""
