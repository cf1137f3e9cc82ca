"""DataFrame-to-DataFrame steps of the workload."""
