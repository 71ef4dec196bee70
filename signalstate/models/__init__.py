"""Per-vehicle and fleet-wide models trained on the event history."""
