"""Readers of the raw inputs and the fixed dimensions."""
