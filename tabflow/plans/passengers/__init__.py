"""Passenger survival: encoded features, five base learners and a stacking ensemble."""
