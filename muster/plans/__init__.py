"""Passenger-specific DataFrame transformations built from the generic operators."""
