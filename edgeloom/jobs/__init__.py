"""Multi-step jobs, each with a single entry point that takes its inputs and paths as arguments."""
