"""Staging layer: rename and cast raw CRM columns for use in the marts."""
