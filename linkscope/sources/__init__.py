"""Readers and writers of the URL feed, DNS answers, requests and feature tables."""
