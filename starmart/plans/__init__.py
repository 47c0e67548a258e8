"""Warehouse jobs composed from the operators: silver cleaning and history, gold publishing, reports."""
