"""The stored tables of a deployment and the pipeline runs that keep them up to date."""
