"""Readers and writers for landing directories, JSON and CSV files, warehouse tables and JDBC."""
