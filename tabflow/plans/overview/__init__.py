"""Summary statistics across all model inputs."""
