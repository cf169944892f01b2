"""Inputs: tables, topics and incremental capture of changing tables."""
