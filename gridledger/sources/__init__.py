"""Readers for landed feeds and readers / writers of the layer tables."""
