"""Data quality tests that report failures without aborting, and the reference SQL used to verify the jobs."""
