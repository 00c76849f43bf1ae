"""Exploratory census analysis: missing values, distributions, and activity by county and industry."""
