"""Operators that turn raw web text into training data: counting, scoring,
extracting, deduplicating, decontaminating and mixing documents."""
