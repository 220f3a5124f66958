"""Batch ETL pipeline from provider feeds to the warehouse: collect, transform, load."""
