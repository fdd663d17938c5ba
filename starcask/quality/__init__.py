"""Source data profiling, load audits and duplicate customer detection."""
