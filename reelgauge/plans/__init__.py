"""Multi-step jobs that write tables. Each can be restarted after a failure."""
