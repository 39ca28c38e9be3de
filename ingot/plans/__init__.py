"""Warehouse models: staging, dimensions, fact, reports, histories, checks, maintenance."""
