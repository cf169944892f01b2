"""Outputs: topics, keyed tables updated in place, and hash stores."""
