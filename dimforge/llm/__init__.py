"""Operators that turn raw web documents into training data: extraction,
fingerprints, near-duplicate search, filtering, mixing, sharding and packing."""
