"""Preparation of text, vector and web-page collections for training language models."""
