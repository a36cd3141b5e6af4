"""DataFrame -> DataFrame operators of the detection jobs."""
