"""DataFrame-to-DataFrame operators: checks, layers, profiles, features,
sketches and models."""
