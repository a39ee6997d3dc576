"""Recurring revenue, subscription and account metrics."""
