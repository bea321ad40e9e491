"""Crawl coverage, failure and history reports built from the capture store."""
