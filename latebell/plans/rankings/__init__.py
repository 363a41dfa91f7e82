"""Rankings of reasons and routes."""
