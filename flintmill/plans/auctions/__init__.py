"""Auction bid reports, summaries, and CSV cleaning and export."""
