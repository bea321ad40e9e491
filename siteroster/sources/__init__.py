"""Readers for the site list, the three page capture formats and the export archive."""
