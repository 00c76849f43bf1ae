"""Scoring studies: candidate features and scores, and how well they predict growth."""
