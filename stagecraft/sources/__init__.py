"""Inputs: stage listings, physical lines of staged files, archives, tables."""
