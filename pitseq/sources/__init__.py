"""Readers, writers and landing of the raw sources and the training output."""
