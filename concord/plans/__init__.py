"""End-to-end jobs (load, refresh, reconcile) and the named queries built on them."""
