"""Learners, fitted models, and utilities for validation and ensembling.

A learner's ``fit`` takes a DataFrame with a ``features`` vector, a 0/1 ``label`` and an optional
integer frequency ``weight``. A model's ``transform`` adds a ``score``, which is higher for the
positive class, and the 0/1 column ``predicted``.
"""
