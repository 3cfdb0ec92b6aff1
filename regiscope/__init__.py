"""Spark analytics for yearly business-register extracts.

The register comes as yearly files whose column layout changes over the
years. This package folds them into one checked table, maps old region codes
to current ones, and reports on any activity, year or area: trends, rankings,
cross-tabs, shares by workforce size and rates per inhabitant.
"""

__version__ = "0.1.0"
