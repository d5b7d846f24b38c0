"""End-to-end batch jobs: each takes its inputs and an output folder."""
