"""Configuration and execution of jobs defined in YAML."""
