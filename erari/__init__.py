"""Municipal open-finance data on Spark: budgets, invoices, investments, plans, costs and debt."""

__version__ = "0.1.0"
