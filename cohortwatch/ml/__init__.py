"""Feature preparation and risk models."""
