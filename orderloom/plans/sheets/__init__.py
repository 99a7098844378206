"""Lookup table refreshes."""
