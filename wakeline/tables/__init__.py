"""Tables maintained by the jobs: replicas, landing tables and the control table."""
