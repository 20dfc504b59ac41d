"""The batch jobs of the travel warehouse, from extraction to reports."""
