"""Failure prediction model: MLlib stages, training, diagnostics and versioned storage."""
