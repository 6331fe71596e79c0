"""App advertising: install attribution and invalid traffic detection."""
