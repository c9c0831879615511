"""Source data profiles and audits used to guide job configuration."""
