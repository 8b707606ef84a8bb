"""Reusable DataFrame operators for periodic panel data.

Each operator is a plain ``DataFrame -> DataFrame`` function taking column
names, keys and thresholds as arguments, so it composes with ``df.transform``
and lets Catalyst plan the whole chain.
"""
