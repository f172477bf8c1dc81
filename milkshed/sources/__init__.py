"""Readers and writers for input tables, landed files, stored tables, job outputs and exports."""
