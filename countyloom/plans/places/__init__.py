"""Process and analyze business records from the place-search service."""
