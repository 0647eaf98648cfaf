"""Readers for trip tables, the zone dimension, landed CSV lines and fetched JSON documents."""
