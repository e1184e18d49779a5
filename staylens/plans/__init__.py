"""Multi-step jobs that write tables to the shared store."""
