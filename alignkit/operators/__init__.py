"""DataFrame operators of the reconciliation workload."""
