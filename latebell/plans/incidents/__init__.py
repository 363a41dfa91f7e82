"""Reading, cleaning and auditing the incident export."""
