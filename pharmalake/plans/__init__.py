"""Model declaration and resolution, and the jobs that build, export and publish models."""
