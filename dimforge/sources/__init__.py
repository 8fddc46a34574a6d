"""Reading the raw tables with declared schemas, and writing results safely:
partition overwrites, versioned tables and upserts."""
