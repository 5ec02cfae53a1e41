"""Scheduled jobs. Each reads from landed tables or the lake and writes its results to the lake."""
