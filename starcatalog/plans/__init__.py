"""Whole plans over the title catalog: the cleaned title table, the star schema, reports."""
