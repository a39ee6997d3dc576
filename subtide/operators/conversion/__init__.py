"""Conversion from trial to paid and from lower to higher tiers."""
