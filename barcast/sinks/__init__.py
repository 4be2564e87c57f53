"""Output sinks: schema-enforced tables on shared storage with atomic writes."""
