"""Readers for the code list, the delimited files and the immigration records."""
