"""Yearly budgets: transform accounting rows into the lines, categories and totals shown on the portal."""
