"""Column functions: JSON envelopes, array and Python literals, flattening, JSON output."""
