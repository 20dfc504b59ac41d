"""PySpark ETL that turns raw CSV exports of business-travel spend into clean tables and reports."""

__version__ = "0.2.0"
