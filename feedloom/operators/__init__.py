"""DataFrame-to-DataFrame operators of the feed system, shared by batch jobs and streams."""
