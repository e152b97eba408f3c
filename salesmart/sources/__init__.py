"""Readers for the mart's inputs and outputs."""
