"""Projection of the planned average bill and comparison with actuals."""
