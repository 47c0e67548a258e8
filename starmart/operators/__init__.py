"""Reusable DataFrame operators that know nothing about the CRM or ERP feeds."""
