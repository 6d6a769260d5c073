"""Job entry points that read inputs, run the plans and write outputs. All jobs are safe to rerun."""
