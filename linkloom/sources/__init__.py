"""Readers for raw link data and writers for the tables the jobs produce."""
