"""Schema-enforced input readers and crash-safe output storage."""
