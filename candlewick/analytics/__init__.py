"""Dashboard tables and backtests. Functions take ``bars`` with one row per symbol and date."""
