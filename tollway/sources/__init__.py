"""Readers for position reports, raw report lines and submitted job arguments."""
