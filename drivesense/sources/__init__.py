"""Readers, validators and sinks of the telematics tables."""
