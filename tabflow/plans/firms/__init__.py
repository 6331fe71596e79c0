"""Firm risk: predict which firms in the evaluation set are likely to fail, using company register data."""
