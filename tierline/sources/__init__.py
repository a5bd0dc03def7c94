"""Readers for tables, stored SQL, folders, landed files, archives and databases."""
