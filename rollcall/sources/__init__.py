"""Input tables, mark loads, exports and report delivery."""
