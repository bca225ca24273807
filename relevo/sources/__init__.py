"""Readers, the table store and exports."""
