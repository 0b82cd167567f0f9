"""Readers for stored tables, raw CSV exports and the company service's JSON pages."""
