"""End-to-end jobs: each reads the raw tables of a data folder, writes its
intermediate and final tables under a fresh run folder and returns its result."""
