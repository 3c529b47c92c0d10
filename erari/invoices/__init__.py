"""Supplier invoices: cleaning, loading, payment reports and audits."""
