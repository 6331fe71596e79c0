"""Diabetes screenings: feature engineering strategies for clinical measures, compared by cross-validation."""
