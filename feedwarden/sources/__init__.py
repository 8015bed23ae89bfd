"""Readers and writers for landing responses, bronze pages, feed records and warehouse tables."""
