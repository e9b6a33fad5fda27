"""Scans of the landed tables, the label workbook and stored payloads."""
