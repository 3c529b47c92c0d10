"""Costs and debt open datasets, published as is with schemas derived from their CSV headers."""
