"""Data quality audits of stored data and feeds, for issues that daily runs never correct."""
