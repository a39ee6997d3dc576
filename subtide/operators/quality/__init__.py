"""Data quality: declarative checks, cross-table reconciliations, and views for investigating an account."""
