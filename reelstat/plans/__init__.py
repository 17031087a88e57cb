"""Query plans: each query as a DataFrame function, plus jobs that read inputs."""
