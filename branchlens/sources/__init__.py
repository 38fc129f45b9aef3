"""Readers for the back-office tables and writers for result tables."""
