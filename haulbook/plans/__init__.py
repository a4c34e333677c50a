"""End-to-end load pipelines built from the operators, and jobs that run them on stored tables."""
