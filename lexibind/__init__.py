"""Codes clinical-research metadata against controlled vocabularies on Apache Spark."""
