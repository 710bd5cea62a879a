"""Outputs: the versioned table store and the semicolon-separated reports."""
