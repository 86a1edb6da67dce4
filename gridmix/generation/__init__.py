"""Analyses of the generation feed: shares, energy, wind adequacy and data quality."""
