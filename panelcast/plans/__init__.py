"""End-to-end jobs: panel preparation, model runs, forecast evaluation and
the named jobs in the ``jobs_*`` modules."""
