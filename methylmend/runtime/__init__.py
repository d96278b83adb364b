"""What the jobs need from the cluster: a session, shared files and size-checked broadcasts."""
