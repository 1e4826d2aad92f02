"""Readers that load tables, files and Kafka topics with the schemas declared in hoptrail.model."""
