"""Inputs and outputs: feed tables, deliveries and snapshots, stored tables, CSV."""
