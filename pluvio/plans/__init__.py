"""Batch jobs: sources -> operators -> sinks, one function per job."""
