"""Per-airport taxi-time models: encoding, training, guardrails, evaluation and persistence."""
