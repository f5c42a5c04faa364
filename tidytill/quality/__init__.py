"""Data quality audits of the raw data, the changes made by cleaning, and their impact on the reports."""
