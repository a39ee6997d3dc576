"""Incremental table updates from the CRM's subscription change data capture (CDC) feed."""
