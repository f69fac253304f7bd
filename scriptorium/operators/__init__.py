"""DataFrame-to-DataFrame transforms shared by batch jobs and streams."""
