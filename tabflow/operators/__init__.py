"""Table operators: reusable DataFrame transformations with no job-specific logic."""
