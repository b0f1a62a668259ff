"""Readers and writers for extract files, warehouse tables, CSV exchange and relational databases."""
