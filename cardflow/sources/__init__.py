"""Readers for the tables, files and streams the jobs start from."""
