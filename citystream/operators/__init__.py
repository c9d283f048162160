"""DataFrame-to-DataFrame operators of the city telemetry jobs."""
