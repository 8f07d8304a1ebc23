"""Multi-step batch jobs that read and update a stored warehouse."""
