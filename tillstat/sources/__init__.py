"""Readers of the POS tables and the raw till feed, and writers of reports."""
