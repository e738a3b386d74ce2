"""Readers and writers for warehouse tables, flat files, the run log and published output."""
