"""Readers for feeds and landing files, and storage for warehouse tables."""
