"""Multi-step jobs that write their results to an output directory."""
