"""Readers: landed feed tables, landed API responses and the REST source."""
