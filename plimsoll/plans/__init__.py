"""End-to-end batch jobs that read input paths and write reports, models and predictions."""
