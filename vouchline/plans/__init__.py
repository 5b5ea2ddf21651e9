"""Batch jobs that read the inputs, apply the operators and write the results. All jobs are safe to rerun."""
