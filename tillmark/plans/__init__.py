"""Multi-step batch jobs that read inputs from paths and write their results to storage."""
