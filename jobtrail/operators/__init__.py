"""DataFrame -> DataFrame jobs, grouped by domain (status, docker, kubernetes, logs, workflow, replay, maintenance)."""
