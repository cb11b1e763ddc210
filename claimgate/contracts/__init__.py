"""Data contracts: versioned Avro schemas, compatibility checks and business rules for claims."""
