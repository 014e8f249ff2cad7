"""End-to-end jobs that read input paths and write results."""
