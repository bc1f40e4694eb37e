"""The batch jobs, one module per subject."""
