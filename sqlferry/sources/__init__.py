"""Readers for lake tables, dataset folders, exported results and warehouses."""
