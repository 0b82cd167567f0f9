"""Statistical estimates and fitted models: approximate results and iterative algorithms."""
