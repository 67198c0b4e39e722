"""DataFrame transforms shared by batch jobs and streaming queries."""
