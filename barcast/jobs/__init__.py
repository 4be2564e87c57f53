"""Batch jobs. Each runs a plan, writes its tables under a target directory and is safe to rerun."""
