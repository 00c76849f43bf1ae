"""Score local markets for expansion from an employment census and business loan approvals."""

__version__ = "0.1.0"
