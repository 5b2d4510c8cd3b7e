"""Batch jobs and reports, and the transformations that they share with the streaming jobs."""
