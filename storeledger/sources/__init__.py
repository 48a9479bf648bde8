"""Readers of the raw exports and writers of warehouse tables."""
