"""Data quality reports on dump contents, dropped records and possible repairs."""
