"""Metrics implemented as DataFrame transformations.

Each operator has an accompanying ``.sql`` file with a simple reference implementation. The
tests check that both produce the same result; see ``subtide.definitions``.
"""
