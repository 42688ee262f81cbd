"""Models beyond the basic crossover. Functions take ``bars`` with one row per symbol and date."""
