"""Deliver job results to the transparency portal's web API."""
