"""Load plans: sources, operators and sinks composed into audited, restartable jobs."""
