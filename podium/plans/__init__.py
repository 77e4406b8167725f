"""Analyses of the Games tables and the jobs that run them."""
