"""The dimensional model: cleaning rules and a star schema with six dimensions and two fact tables."""
