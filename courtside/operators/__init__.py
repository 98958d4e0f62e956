"""DataFrame -> DataFrame operators of the contest workload."""
