"""Multi-step batch jobs that read sources and write tables."""
