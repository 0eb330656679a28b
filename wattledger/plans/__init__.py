"""End-to-end jobs that combine the other packages and publish their results to an output folder."""
