"""Column-level functions: codecs, event time, envelopes and routing rules."""
